"""Comment curation: bot mentions, cleaning, filler, location, region,
adverts, per-post text dedupe and the reports over them.

Every function is a narrow transformation except the region lookup (a
size-checked broadcast join against the 34-row region table), the per-post
dedupe (an aggregate with map-side combine) and the reports (one global
aggregate each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.text import (ad_hits, clean_text, is_advert, is_filler,
                                     mentions_bot, trim_ws)

UNKNOWN_LOCATION = "IP未知"


def drop_bot_mentions(comments: DataFrame, text: str = "content") -> DataFrame:
    """Drop rows whose raw text at-mentions the assistant; null text stays."""
    return comments.where(~mentions_bot(F.col(text)))


def with_clean(comments: DataFrame, text: str = "content", out: str = "clean") -> DataFrame:
    return comments.withColumn(out, clean_text(F.col(text)))


def drop_empty_text(cleaned: DataFrame, clean: str = "clean") -> DataFrame:
    return cleaned.where(F.col(clean).isNotNull() & (F.col(clean) != ""))


def drop_filler(cleaned: DataFrame, clean: str = "clean") -> DataFrame:
    return cleaned.where(~is_filler(F.col(clean)))


def _regions(region_map: DataFrame) -> DataFrame:
    return region_map.select(F.col("location").alias("_loc"), F.col("region").alias("_region"))


def with_region(df: DataFrame, region_map: DataFrame, location: str = "ip_location") -> DataFrame:
    """Add ``_region`` (null when the trimmed location is not listed)."""
    return (df.withColumn("_loc", trim_ws(F.col(location)))
            .join(_regions(region_map), "_loc", "left"))


def split_by_location(comments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Label each row ``kept`` (one of the listed locations) or ``other``;
    ``unknown`` marks the explicit unknown-location value."""
    return (with_region(comments, region_map)
            .withColumn("side", F.when(F.col("_region").isNotNull(), "kept").otherwise("other"))
            .withColumn("unknown", F.coalesce(F.col("_loc") == UNKNOWN_LOCATION, F.lit(False)))
            .drop("_loc", "_region"))


def attach_region(comments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add ``region`` after ``ip_location``; empty when not listed."""
    out = (with_region(comments, region_map)
           .withColumn("region", F.coalesce(F.col("_region"), F.lit("")))
           .drop("_loc", "_region"))
    cols = [c for c in comments.columns]
    at = cols.index("ip_location") + 1 if "ip_location" in cols else len(cols)
    return out.select(*cols[:at], "region", *cols[at:])


def tag_ads(df: DataFrame, text: str = "content") -> DataFrame:
    """Add ``is_ad_promo`` and ``ad_hit_keywords``; drops nothing."""
    return df.withColumns({"is_ad_promo": is_advert(F.col(text)),
                           "ad_hit_keywords": ad_hits(F.col(text))})


def dedupe_content(comments: DataFrame, keys=("platform", "post_id", "content"),
                   order=("add_ts", "comment_id")) -> DataFrame:
    """First row per (post, identical text): earliest by ``order``.
    Null text equals null text. Partial aggregation runs before the
    shuffle, so a viral post's rows are combined map-side."""
    first = F.min(F.struct(*[F.col(c) for c in order]))
    return (comments.groupBy(*keys).agg(first.alias("_f"))
            .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in order]))


def outcomes(comments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Label every row with its first cleaning outcome:
    bot, empty, filler, kept or other."""
    c = with_region(comments, region_map).withColumn("clean", clean_text(F.col("content")))
    outcome = (F.when(mentions_bot(F.col("content")), "bot")
               .when(F.col("clean").isNull() | (F.col("clean") == ""), "empty")
               .when(is_filler(F.col("clean")), "filler")
               .when(F.col("_region").isNotNull(), "kept")
               .otherwise("other"))
    return c.withColumn("outcome", outcome)


def clean_report(comments: DataFrame, region_map: DataFrame) -> DataFrame:
    """One row of outcome counts; total = bot + empty + filler + kept + other."""
    o = outcomes(comments, region_map)

    def is_(value):
        return F.col("outcome") == value

    changed = (F.col("outcome") != "bot") & F.col("content").isNotNull() & \
        (F.col("content") != F.col("clean"))
    return o.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_("bot")).alias("bot"),
        F.count_if(is_("empty")).alias("empty"),
        F.count_if(is_("filler")).alias("filler"),
        F.count_if(is_("kept")).alias("kept"),
        F.count_if(is_("other")).alias("other"),
        F.count_if(changed).alias("changed"),
        F.count_if(is_("other") & (F.col("_loc") == UNKNOWN_LOCATION)).alias("unknown_ip"),
    )


def region_distribution(comments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Kept rows per region."""
    return (outcomes(comments, region_map).where(F.col("outcome") == "kept")
            .groupBy(F.col("_region").alias("region"))
            .agg(F.count(F.lit(1)).alias("comments")))


def ad_report(comments: DataFrame) -> DataFrame:
    """Rows before and after per-post text dedupe, and adverts kept."""
    groups = (comments.groupBy("platform", "post_id", "content")
              .agg(F.count(F.lit(1)).alias("_n")))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("before"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("removed"),
        F.count(F.lit(1)).alias("after"),
        F.count_if(is_advert(F.col("content"))).alias("flagged"),
    ).fillna(0)


def top_ad_signals(comments: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent rule combinations among advert rows."""
    flagged = tag_ads(comments.select("content")).where("is_ad_promo")
    counts = flagged.groupBy("ad_hit_keywords").agg(F.count(F.lit(1)).alias("rows"))
    # Top-k over the (small) set of combinations: TakeOrderedAndProject.
    order = [F.desc("rows"), F.col("ad_hit_keywords").cast("binary")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ad_hit_keywords", "rows")
