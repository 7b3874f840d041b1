"""Jobs over the stored post table, typed views of stored comments and
the keyed upserts that keep the stored tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import html_to_text as strip_html
from feedlake.operators import merge, selection, stored, threads
from feedlake.sources.tables import Tables

CAMPING_GEAR = "露营装备"


def preview(spark: SparkSession, root: str) -> DataFrame:
    return stored.preview(Tables(spark, root).note_store, limit=100)


def find_records(spark: SparkSession, root: str) -> DataFrame:
    return stored.find_records(Tables(spark, root).note_store,
                               {"platform": "dy", "source_keyword": CAMPING_GEAR}, limit=0)


def published_between(spark: SparkSession, root: str) -> DataFrame:
    return stored.published_between(Tables(spark, root).note_store, "2024-03-05", "2024-03-06")


def published_within(spark: SparkSession, root: str) -> DataFrame:
    return stored.published_within(Tables(spark, root).note_store, "week", 1713110400)


def parse_counts(spark: SparkSession, root: str) -> DataFrame:
    return stored.parse_counts(Tables(spark, root).note_store)


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return selection.keyword_search(Tables(spark, root).note_store, n=20)


def comments_of_posts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    posts = t.note_store.where(F.col("source_keyword") == CAMPING_GEAR)
    return threads.comments_of_posts(t.comment_store, posts).select("comment_id", "platform", "post_id", "content")


def rank_comments(spark: SparkSession, root: str) -> DataFrame:
    return threads.rank_comments(Tables(spark, root).comment_store, n=10)


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    """The stored comments of every post as readable threads."""
    return threads.comment_threads(Tables(spark, root).comment_store)


def format_epochs(spark: SparkSession, root: str) -> DataFrame:
    return stored.format_epochs(Tables(spark, root).comment_store)


def unify_platforms(spark: SparkSession, root: str) -> DataFrame:
    return stored.unify_comments(Tables(spark, root).comment_store)


def conform_table(spark: SparkSession, root: str) -> DataFrame:
    return stored.conform_table(Tables(spark, root).note_store)[0]


def conform_report(spark: SparkSession, root: str) -> DataFrame:
    return stored.conform_table(Tables(spark, root).note_store)[1]


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).page_captures
    return p.select("page_id", strip_html(F.col("html")).alias("text"))


# ---- upserts ---------------------------------------------------------------------

def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = t.note_store.where(F.col("platform") == "dy")
    return merge.upsert_rows(target, merge.dy_detail_writes(t.captures), merge.DY_SUPPLIED, platform="dy")


def upsert_guarded(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = t.note_store.where(F.col("platform") == "dy")
    out = merge.upsert_guarded(target, merge.dy_detail_writes(t.captures), merge.DY_SUPPLIED, platform="dy")
    return out.select("post_id", "platform", "title", "desc", "liked_count", "add_ts", "last_modify_ts")


def upsert_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = t.note_store.where(F.col("platform") == "xhs")
    return merge.upsert_columns(target, merge.xhs_detail_writes(t.captures), merge.XHS_MUTABLE, platform="xhs")


# ---- DuckDB statements of the same results (used by the tests) -------------

_SECONDS = "(CASE WHEN create_time > 1000000000000 THEN create_time // 1000 ELSE create_time END)"
_DIGITS = "coalesce(try_cast(regexp_extract({c}, '[0-9]+') AS BIGINT), 0)"

FIND_CAMPING_GEAR_POSTS_SQL = "SELECT * FROM note_store WHERE platform = 'dy' AND source_keyword = '露营装备'"

PUBLISHED_MARCH_5_TO_6_SQL = (f"SELECT post_id, platform, create_time FROM note_store "
                              f"WHERE {_SECONDS} BETWEEN 1709568000 AND 1709740799")

PUBLISHED_WEEK_BEFORE_APRIL_15_SQL = (f"SELECT post_id, platform, create_time FROM note_store "
                                      f"WHERE {_SECONDS} BETWEEN 1713110400 - 604800 AND 1713110400")

PARSE_COUNTS_SQL = ("SELECT post_id, platform, liked_count, " + _DIGITS.format(c="liked_count") + " AS likes, "
                    "comment_count, " + _DIGITS.format(c="comment_count") + " AS comments, "
                    "share_count, " + _DIGITS.format(c="share_count") + " AS shares FROM note_store")

PREVIEW_SQL = ("SELECT post_id, platform, title, add_ts, (SELECT count(*) FROM note_store) AS total "
               "FROM note_store ORDER BY add_ts, platform, post_id, last_modify_ts LIMIT 100")

COMMENTS_OF_CAMPING_GEAR_POSTS_SQL = (
    "SELECT comment_id, platform, post_id, content FROM comment_store c WHERE EXISTS ("
    "SELECT 1 FROM note_store n WHERE n.source_keyword = '露营装备' AND n.platform = c.platform "
    "AND n.post_id = c.post_id)")

COMMENT_DATES_SQL = (
    "SELECT comment_id, platform, create_time, "
    f"coalesce(strftime(make_timestamp(({_SECONDS} + 28800) * 1000000), '%Y-%m-%d'), '') AS date, "
    f"coalesce(strftime(make_timestamp(({_SECONDS} + 28800) * 1000000), '%Y-%m-%d %H:%M:%S'), '') AS date_time "
    "FROM comment_store")

UNIFIED_COMMENTS_SQL = (
    "SELECT platform, comment_id, post_id, CASE WHEN parent_comment_id IS NULL OR parent_comment_id IN ('', '0') "
    "OR parent_comment_id = comment_id THEN NULL ELSE parent_comment_id END AS parent_comment_id, "
    f"user_id AS author_id, content, make_timestamp({_SECONDS} * 1000000) AS created_at, "
    + _DIGITS.format(c="like_count") + " AS likes, " + _DIGITS.format(c="sub_comment_count") + " AS replies, "
    "ip_location FROM comment_store")

_STRICT = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast(trim({c}) AS BIGINT) END")

CONFORMED_POSTS_SQL = (
    "SELECT post_id, platform, title, " + _STRICT.format(c="liked_count") + " AS liked_count, "
    + _STRICT.format(c="comment_count") + " AS comment_count, " + _STRICT.format(c="share_count")
    + " AS share_count, CAST(NULL AS BIGINT) AS collected_count, add_ts, last_modify_ts FROM note_store")


PAGE_TEXT_SQL = (
    "SELECT page_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(html, "
    "'(?s)<script[^>]*>.*?</script>', '', 'g'), '(?s)<style[^>]*>.*?</style>', '', 'g'), '<[^>]+>', '', 'g'), "
    "'^[\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}"
    "\\x{205f}\\x{3000}]+|[\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}"
    "\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g') AS text FROM page_captures")


def upsert_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    docs = merge.row_documents(t.note_store.where(F.col("platform") == "xhs"), "post_id", "last_modify_ts")
    return merge.upsert_documents(docs, merge.xhs_note_patches(t.captures))
