"""Activity summaries over the captured and stored data: what each search
keyword found per day, how active and popular each stored creator is, and
how each crawl run went by its log.

Each is an aggregation with map-side combining, so a hot keyword, creator
or run is pre-aggregated before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.text import log_level, trim_ws
from feedlake.functions.values import CHINA_TZ, compact_count, epoch_seconds, first_digits
from feedlake.operators import bili, dy, ks, search, wb, xhs, zhihu
from feedlake.operators.common import latest_per_key
from feedlake.sources.tables import Tables


def keyword_daily_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per platform, search keyword and capture day (UTC+8): distinct posts
    the successful search pages returned, and how many of them were not
    in the stored post table."""
    t = Tables(spark, root)
    hits = search.search_hits(t.captures).where(F.col("post_id").isNotNull())
    days = t.captures.select("capture_id", F.to_date(F.from_utc_timestamp("captured_at", CHINA_TZ)).alias("day")) \
        .dropDuplicates(["capture_id"])
    stored = t.note_store.select("platform", "post_id").distinct().withColumn("_stored", F.lit(True))
    found = (hits.join(days, "capture_id").select("platform", "source_keyword", "day", "post_id").distinct()
             .join(stored, ["platform", "post_id"], "left"))
    return found.groupBy("platform", "source_keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("_stored").isNull()).alias("new_posts"))


def creator_post_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and creator of the stored posts (latest version of each
    post): number of posts, summed likes, comments and shares (first run of
    digits of each counter) and the first and last publish times."""
    cols = ["platform", "post_id", "user_id", "liked_count", "comment_count", "share_count", "create_time",
            "last_modify_ts"]
    posts = Tables(spark, root).note_store.select(*cols)
    # Newest version first; equal times fall back to the other columns so
    # the choice does not depend on row order.
    latest = latest_per_key(posts, ["platform", "post_id"], ["last_modify_ts", "user_id", "liked_count",
                                                             "comment_count", "share_count", "create_time"])
    t = epoch_seconds(F.col("create_time"))
    return latest.where(F.col("user_id").isNotNull()).groupBy("platform", "user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(first_digits(F.col("liked_count"))).alias("likes"),
        F.sum(first_digits(F.col("comment_count"))).alias("comments"),
        F.sum(first_digits(F.col("share_count"))).alias("shares"),
        F.min(t).alias("first_published"), F.max(t).alias("last_published"))


def post_growth(spark: SparkSession, root: str) -> DataFrame:
    """Likes of each post at the end of every day (UTC+8) it was captured,
    and how many it ``gained`` since the captured day before."""
    captures = Tables(spark, root).captures
    sources = [("xhs", xhs.notes, "note_id", "liked_count"), ("dy", dy.posts, "aweme_id", "liked_count"),
               ("ks", ks.videos, "video_id", "liked_count"), ("bili", bili.videos, "video_id", "liked_count"),
               ("wb", wb.notes, "note_id", "liked_count"), ("zhihu", zhihu.contents, "content_id", "voteup_count")]
    records = reduce(DataFrame.unionByName, [
        posts(captures).select("capture_id", F.lit(platform).alias("platform"), F.col(key).alias("post_id"),
                               compact_count(F.col(likes).cast("string")).alias("likes"))
        for platform, posts, key, likes in sources])
    times = captures.select("capture_id", "captured_at").dropDuplicates(["capture_id"])
    dated = (records.where(F.col("likes").isNotNull()).join(times, "capture_id")
             .withColumn("day", F.to_date(F.from_utc_timestamp("captured_at", CHINA_TZ))))
    daily = latest_per_key(dated, ["platform", "post_id", "day"], ["captured_at", "capture_id", "likes"])
    before = F.lag("likes").over(Window.partitionBy("platform", "post_id").orderBy("day"))
    return daily.select("platform", "post_id", "day", "likes", (F.col("likes") - before).alias("gained"))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many commenters each two creators of a platform share."""
    t = Tables(spark, root)
    creators = t.note_store.where(F.col("user_id").isNotNull()).select(
        "platform", "post_id", F.col("user_id").alias("creator")).distinct()
    # Who commented on a post is settled before its creators are joined, so
    # a post with very many comments is small by then.
    commenters = t.comment_store.where(F.col("user_id").isNotNull()).select("platform", "post_id", "user_id").distinct()
    members = (commenters.join(creators, ["platform", "post_id"]).where(F.col("user_id") != F.col("creator"))
               .select("platform", "creator", "user_id").distinct())
    sizes = members.groupBy("platform", "creator").agg(F.count(F.lit(1)).alias("size"))
    a = members.withColumnRenamed("creator", "creator_a")
    b = members.withColumnRenamed("creator", "creator_b")
    shared = (a.join(b, ["platform", "user_id"]).where(F.col("creator_a") < F.col("creator_b"))
              .groupBy("platform", "creator_a", "creator_b").agg(F.count(F.lit(1)).alias("shared")))
    for side in ("a", "b"):
        shared = shared.join(sizes.select("platform", F.col("creator").alias(f"creator_{side}"),
                                          F.col("size").alias(f"audience_{side}")), ["platform", f"creator_{side}"])
    either = F.col("audience_a") + F.col("audience_b") - F.col("shared")
    return shared.select("platform", "creator_a", "creator_b", "shared", "audience_a", "audience_b",
                         (F.col("shared") / either).alias("similarity"))


LEVELS = [("error", "errors"), ("warning", "warnings"), ("success", "successes"), ("debug", "debugs"),
          ("info", "infos")]


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: its non-blank log lines counted by level, the first
    and last log time, and the level of its last line (largest line
    number). A redelivered line is counted once."""
    logs = Tables(spark, root).run_logs
    names = F.array(*[F.lit(lvl) for lvl, _ in LEVELS])
    # The level travels as its 1-based position in LEVELS so that every
    # aggregation buffer is fixed-width (hash aggregation, no sort).
    labelled = (logs.where(trim_ws(F.col("line")) != "")
                .select("run_id", "line_no", "logged_at",
                        F.array_position(names, log_level(F.col("line"))).cast("int").alias("code")))
    # Copies share (run_id, line_no); dropping them first spreads a hot run
    # over many tasks, and the per-run totals then combine map-side.
    lines = labelled.groupBy("run_id", "line_no").agg(F.min("logged_at").alias("logged_at"),
                                                      F.min("code").alias("code"))
    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("code") == i + 1).alias(name) for i, (_, name) in enumerate(LEVELS)],
        F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"),
        F.max_by("code", "line_no").alias("_last")
    ).withColumn("last_level", F.element_at(names, F.col("_last"))).drop("_last")


# DuckDB statement of run_log_summary (tests compare the two). Unicode white
# space is spelled out for RE2, which reads \s as ASCII only.
_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
RUN_LOG_SUMMARY_SQL = f"""
WITH kept AS (
  SELECT DISTINCT run_id, line_no, logged_at, line FROM run_logs
  WHERE regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') <> ''),
levelled AS (
  SELECT run_id, line_no, logged_at,
         CASE WHEN upper(line) LIKE '%ERROR%' OR upper(line) LIKE '%FAILED%' THEN 'error'
              WHEN upper(line) LIKE '%WARN%' THEN 'warning'
              WHEN upper(line) LIKE '%SUCCESS%' OR line LIKE '%完成%' OR line LIKE '%成功%' THEN 'success'
              WHEN upper(line) LIKE '%DEBUG%' THEN 'debug'
              ELSE 'info' END AS level
  FROM kept)
SELECT run_id, count(*) AS lines,
       count(*) FILTER (WHERE level = 'error') AS errors,
       count(*) FILTER (WHERE level = 'warning') AS warnings,
       count(*) FILTER (WHERE level = 'success') AS successes,
       count(*) FILTER (WHERE level = 'debug') AS debugs,
       count(*) FILTER (WHERE level = 'info') AS infos,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       arg_max(level, line_no) AS last_level
FROM levelled GROUP BY run_id
"""
