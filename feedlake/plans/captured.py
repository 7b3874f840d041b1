"""Jobs that normalise captured API responses into the stored table shapes.

Each job filters ``captures`` down to one platform and its kinds (pushed
into the Parquet scan), parses the body once with a declared schema and
projects the record columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import bili, dy, ks, search, wb, xhs, zhihu
from feedlake.sources import buckets, sinks
from feedlake.sources.captures import classify
from feedlake.sources.tables import Tables


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).captures


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).page_captures


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """Success or rejection reason of every capture."""
    c = classify(_captures(spark, root))
    return c.select("capture_id", "platform", "kind", "ok", "reason").dropDuplicates(["capture_id"])


def rejected_captures(spark: SparkSession, root: str) -> DataFrame:
    """Reject output: failed captures with their reason."""
    c = classify(_captures(spark, root)).where(~F.col("ok"))
    return c.dropDuplicates(["capture_id"])


def search_hits(spark: SparkSession, root: str) -> DataFrame:
    return search.search_hits(_captures(spark, root)).select(
        "capture_id", "pos", "platform", "source_keyword", "page_no", "post_id")


def wb_flatten_cards(spark: SparkSession, root: str) -> DataFrame:
    c = wb.flatten_cards(_captures(spark, root))
    return c.select("capture_id", "pos", "kind", "nested", F.col("mblog.id").alias("mblog_id")) \
        .dropDuplicates(["capture_id", "pos"])


def xhs_notes(spark, root):
    return xhs.notes(_captures(spark, root))


def xhs_comments(spark, root):
    return xhs.comments(_captures(spark, root))


def xhs_creators(spark, root):
    return xhs.page_creators(_pages(spark, root))[0]


def xhs_page_state(spark, root):
    return xhs.page_notes(_pages(spark, root))[0].drop("captured_at")


def dy_posts(spark, root):
    return dy.posts(_captures(spark, root))


def dy_comments(spark, root):
    return dy.comments(_captures(spark, root))


def dy_creators(spark, root):
    return dy.creators(_captures(spark, root))


def media_urls(spark, root):
    return dy.media_urls(_captures(spark, root))


def ks_videos(spark, root):
    return ks.videos(_captures(spark, root))


def ks_comments(spark, root):
    return ks.comments(_captures(spark, root))


def ks_creators(spark, root):
    return ks.creators(_captures(spark, root))


def bili_videos(spark, root):
    return bili.videos(_captures(spark, root))


def bili_creators(spark, root):
    return bili.creators(_captures(spark, root))


def bili_comments(spark, root):
    return bili.comments(_captures(spark, root))


def bili_dynamics(spark, root):
    return bili.dynamics(_captures(spark, root))


def best_rendition(spark, root):
    return bili.best_rendition(_captures(spark, root))


def cap_per_parent(spark, root):
    return bili.cap_per_parent(_captures(spark, root), n=100)


def follow_graph_build(spark, root):
    return bili.follow_edges(_captures(spark, root))


def run_follow_graph(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Upsert the captured follow edges into the table kept at ``table``,
    which the first run creates, and return it."""
    edges, key = follow_graph_build(spark, root), ["up_id", "fan_id"]
    if sinks.versions(spark, table):
        buckets.upsert(edges, table, key, bili.upsert_edges)
    else:
        buckets.create(edges, table, key)
    return buckets.read(spark, table)


def wb_notes(spark, root):
    return wb.notes(_captures(spark, root))


def wb_comments(spark, root):
    return wb.comments(_captures(spark, root))


def wb_creators(spark, root):
    return wb.creators(_captures(spark, root))


def wb_page_state(spark, root):
    return wb.page_state(_pages(spark, root))


def parse_offset_times(spark, root):
    return wb.offset_times(_captures(spark, root))


def zhihu_contents(spark, root):
    return zhihu.contents(_captures(spark, root))


def zhihu_comments(spark, root):
    return zhihu.comments(_captures(spark, root))


def zhihu_page_contents(spark, root):
    return zhihu.page_contents(_pages(spark, root))


def zhihu_page_creators(spark, root):
    return zhihu.page_creators(_pages(spark, root))
