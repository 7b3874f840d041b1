"""Jobs that select posts and comments the way the crawl modes do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.refs import creator_ref, post_ref, query_params
from feedlake.functions.text import trim_ws
from feedlake.operators import search, selection, threads
from feedlake.sources.captures import successful
from feedlake.sources.tables import Tables


def new_records(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hits = search.search_hits(t.captures).where(F.col("platform") == "dy")
    history = t.note_store.where(F.col("platform") == "dy")
    out = selection.new_records(hits, history, "post_id")
    return out.select(F.col("_k").alias("aweme_id"), "capture_id", "pos")


def page_range(spark: SparkSession, root: str) -> DataFrame:
    captures = Tables(spark, root).captures
    pages = successful(captures, kinds=["search_page"])
    return selection.page_range(search.search_hits(captures), pages, start=1, max_items=100)


def daily_quota(spark: SparkSession, root: str) -> DataFrame:
    return selection.daily_quota(Tables(spark, root).captures, "2024-02-01", "2024-04-30", per_day=5, total=100)


def owner_feed(spark: SparkSession, root: str) -> DataFrame:
    return selection.owner_feed(Tables(spark, root).captures, xhs_cap=100)


def select_posts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.select_posts(t.post_refs, t.captures)


def resolve_short_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.resolve_short_links(t.post_refs, t.short_links)


def hydrate_hits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.hydrate_hits(t.captures, t.page_captures)


def search_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The xhs posts found for each keyword by time and by popularity."""
    t = Tables(spark, root)
    return selection.search_rankings(t.captures, t.page_captures)


def expand_long_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.expand_long_text(t.captures, t.page_captures)


def attach_replies(spark: SparkSession, root: str) -> DataFrame:
    return threads.attach_replies(Tables(spark, root).captures, n=500)


def thread_budget(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_budget(Tables(spark, root).captures, n=500)


def trim_page_chain(spark: SparkSession, root: str) -> DataFrame:
    return threads.trim_page_chain(Tables(spark, root).captures)


# ---- references -------------------------------------------------------------

POST_REF_PLATFORMS = ["dy", "xhs", "bili", "ks", "zhihu"]


def parse_post_refs(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).post_refs.where((F.col("entity") == "post")
                                            & F.col("platform").isin(*POST_REF_PLATFORMS))
    p = post_ref(F.col("platform"), F.col("ref"))
    return r.select("ref_id", "platform", p["post_id"].alias("post_id"), p["ref_type"].alias("ref_type"),
                    p["xsec_token"].alias("xsec_token"), p["question_id"].alias("question_id"))


def parse_creator_refs(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).post_refs.where((F.col("entity") == "creator")
                                            & F.col("platform").isin(*POST_REF_PLATFORMS))
    return r.select("ref_id", "platform", creator_ref(F.col("platform"), F.col("ref")).alias("creator_id"))


def url_params(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).post_refs.where(trim_ws(F.col("ref")).contains("?"))
    return r.select("ref_id", query_params(F.col("ref")).alias("params"))
