"""The comment curation run over exported dy comment files, as one plan:
merge the export files, convert to the eight curation columns, drop bot
mentions, clean text, drop empty and filler texts, keep listed locations,
attach regions, dedupe texts per post, tag adverts and renumber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import curate
from feedlake.operators.common import ordinal
from feedlake.plans.exports import CURATION_FIELDS, LINE_CHUNK, csv_rows, merged_records
from feedlake.session import cut_lineage
from feedlake.sources.tables import Tables


def tagged_comments(lines: DataFrame, region_map: DataFrame) -> DataFrame:
    """Curated rows in merge order (``ord``) with region and advert tags."""
    rows = csv_rows(merged_records(lines), CURATION_FIELDS, ["ord"])
    rows = curate.drop_bot_mentions(rows)
    rows = curate.drop_filler(curate.drop_empty_text(curate.with_clean(rows)))
    rows = rows.withColumn("content", F.col("clean")).drop("clean")
    kept = curate.split_by_location(rows, region_map).where(F.col("side") == "kept").drop("side", "unknown")
    regioned = curate.attach_region(kept, region_map)
    # First row per (post, text) in merge order, carried whole by the aggregate.
    others = [c for c in regioned.columns if c not in ("ord", "aweme_id", "content")]
    deduped = (regioned.groupBy("aweme_id", "content").agg(F.min(F.struct("ord", *others)).alias("_f"))
               .select("_f.ord", "aweme_id", "content", *[F.col(f"_f.{c}") for c in others]))
    return curate.tag_ads(deduped)


def curated_comments(lines: DataFrame, region_map: DataFrame) -> DataFrame:
    """Curated rows in merge order with region, advert tags and new ids
    (1..N in merge order, zero-padded to the digits of N)."""
    tagged = cut_lineage(tagged_comments(lines, region_map))
    numbered = ordinal(tagged, ["ord"], [F.floor(F.col("ord") / LINE_CHUNK)], "_n")
    total = tagged.agg(F.count(F.lit(1))).scalar()
    width = F.length(total.cast("string"))
    out = numbered.withColumn(
        "new_id", F.lpad(F.col("_n").cast("string"), width, "0"))
    return out.select("ord", "new_id", F.col("comment_id").alias("old_id"), "aweme_id", "content", "create_time",
                      "user_id", "like_count", "sub_comment_count", "ip_location", "region", "is_ad_promo",
                      "ad_hit_keywords")


def comment_curation_run(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curated_comments(t.export_lines, t.region_map)


def region_advert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Real comments per region after the full curation, and how many of
    them are adverts."""
    t = Tables(spark, root)
    c = tagged_comments(t.export_lines, t.region_map)
    return c.groupBy("region").agg(F.count(F.lit(1)).alias("comments"),
                                   F.count_if("is_ad_promo").alias("adverts"))
