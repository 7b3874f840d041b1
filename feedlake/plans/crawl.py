"""The three crawl modes and comment collection, end to end over captured
data: find or resolve posts, normalise them, mark what is new and store.

Each ``*_crawl_store`` job returns its result table; the ``run_*`` functions
also perform the writes (reject output, JSON-lines files, upserted tables)
into folders the caller names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.refs import creator_ref, last_segment, param
from feedlake.functions.text import trim_ws
from feedlake.functions.values import parse_local_time
from feedlake.operators import bili, dy, ks, merge, search, selection, threads, tieba, unify, wb, xhs, zhihu
from feedlake.operators.common import earliest_per_key, latest_per_key, ordinal
from feedlake.session import cut_lineage
from feedlake.sources import buckets, sinks
from feedlake.sources.captures import classify
from feedlake.sources.tables import Tables


def place_name(location: Column) -> Column:
    """The place alone, without the label that some platforms put before it."""
    return F.regexp_replace(location, r"^IP ?属地[:：]?\s*", "")


def _epoch_as_stored(time: Column) -> Column:
    """Epoch seconds, or milliseconds on xhs."""
    return F.when(F.col("platform") == "xhs", F.unix_millis(time)).otherwise(F.unix_seconds(time))


def note_store_columns() -> dict:
    """Stored post table columns from unified posts; counters keep the text
    that the platform gave."""
    return {
        "post_id": F.col("post_id"), "platform": F.col("platform"), "user_id": F.col("author_id"),
        "nickname": F.col("nickname"), "title": F.col("title"), "desc": F.col("text"),
        "create_time": _epoch_as_stored(F.col("created_at")), "liked_count": F.col("liked_count"),
        "comment_count": F.col("comment_count"), "share_count": F.col("share_count"),
        "ip_location": place_name(F.col("ip_location")), "note_url": F.col("url"), "source_keyword": F.col("source_keyword"),
    }


def _stored(df: DataFrame) -> DataFrame:
    return df.select("platform", "post_id").distinct().withColumn("_stored", F.lit(True))


# ---- search mode ------------------------------------------------------------------------

def search_found(captures: DataFrame, note_store: DataFrame) -> DataFrame:
    """Posts each keyword's successful search pages returned, whether each
    is new to the store, and the first capture showing it."""
    hits = search.search_hits(captures.where(F.col("mode") == "search")).where(F.col("post_id").isNotNull())
    found = hits.groupBy("platform", "source_keyword", "post_id").agg(
        F.min("capture_id").alias("first_capture_id"))
    return (found.join(_stored(note_store), ["platform", "post_id"], "left")
            .select("platform", "source_keyword", "post_id", F.col("_stored").isNull().alias("is_new"),
                    "first_capture_id"))


def search_crawl_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search_found(t.captures, t.note_store)


def posts_as_stored(posts: DataFrame) -> DataFrame:
    """Unified posts in the stored post table's columns, with a write
    order (``capture_id``) and time (``_at``) for upserts."""
    return posts.select(*[c.alias(n) for n, c in note_store_columns().items()], "capture_id", "_at",
                        F.col("_at").alias("last_modify_ts"))


def run_search_crawl(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Search mode with all its writes under ``out``: rejects, found posts
    as JSON lines by platform, mode and day, and the upserted post table."""
    t = Tables(spark, root)
    captures = t.captures.where(F.col("mode") == "search")
    classify(captures).where(~F.col("ok")).dropDuplicates(["capture_id"]) \
        .write.mode("overwrite").parquet(f"{out}/rejects")
    found = search_found(t.captures, t.note_store)
    posts = unified_posts_with_order(captures).join(found.select("platform", "post_id").distinct(),
                                                    ["platform", "post_id"], "left_semi")
    sinks.write_jsonl(posts.withColumn("mode", F.lit("search")).drop("capture_id", "_at"),
                      f"{out}/posts_jsonl", ts="created_at")
    store_posts(t.note_store, posts, out)
    return found


def store_posts(note_store: DataFrame, posts: DataFrame, out: str) -> None:
    """Upsert ``posts`` into the post table kept under ``out``, which starts as
    a copy of ``note_store``."""
    _upsert(note_store, posts_as_stored(posts), f"{out}/note_store", ["platform", "post_id"], list(note_store_columns()))


def _upsert(start: DataFrame, writes: DataFrame, table: str, key: list[str], columns: list[str]) -> None:
    supplied = [c for c in columns if c not in key] + ["last_modify_ts"]
    if not sinks.versions(start.sparkSession, table):
        buckets.create(start, table, key)
    buckets.upsert(writes, table, key, lambda rows, new: merge.upsert_rows(rows, new, supplied, key=key, keep_known=True))


def unified_posts_with_order(captures: DataFrame) -> DataFrame:
    """Unified posts of every platform with the capture that produced
    them; one row per (platform, post_id), the latest capture winning."""
    sources = {"xhs": xhs.notes, "dy": dy.posts, "ks": ks.videos, "bili": bili.videos, "wb": wb.notes,
               "zhihu": zhihu.contents}
    posts = unify.union_all([unify.posts(f(captures), p, unify.POST_MAPS[p]) for p, f in sources.items()])
    at = captures.select("capture_id", F.unix_millis("captured_at").alias("_at")).dropDuplicates(["capture_id"])
    return latest_per_key(posts.join(at, "capture_id"), ["platform", "post_id"], ["capture_id"])


# ---- detail mode ----------------------------------------------------------------------------

def page_posts(pages: DataFrame) -> DataFrame:
    """Unified posts that have a detail page of their own (xhs, wb, zhihu,
    tieba); ``capture_id`` is the page's id, and the latest page wins."""
    threads = tieba.records(pages, "thread_details").withColumn(
        "created_at", F.nullif(parse_local_time(F.col("publish_time")), F.lit(0)))
    sources = {"xhs": xhs.page_notes(pages)[0], "wb": wb.page_posts(pages).select("page_id", *wb.note_fields(F.col("s"))),
               "zhihu": zhihu.page_contents(pages), "tieba": threads}
    posts = unify.union_all([unify.posts(df.withColumnRenamed("page_id", "capture_id"), p, unify.POST_MAPS[p])
                             for p, df in sources.items()])
    at = pages.select(F.col("page_id").alias("capture_id"), F.unix_millis("captured_at").alias("_at")).dropDuplicates(["capture_id"])
    return latest_per_key(posts.join(at, "capture_id"), ["platform", "post_id"], ["capture_id"])


def detail_posts(refs: DataFrame, short_links: DataFrame, captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Referenced posts (ids, URLs and resolved short links) with their
    captured detail, normalised to the unified post shape. ``detail`` tells
    whether it came from an ``api`` response or, failing that, a ``page``."""
    chosen = selection.select_posts(refs, captures).select("platform", "post_id")
    short = selection.resolve_short_links(refs, short_links).select(F.lit("dy").alias("platform"), "post_id")
    named = selection.parsed_refs(refs).where(F.col("platform").isin("xhs", "zhihu", "wb", "tieba")).select(
        "platform", F.when(F.col("platform").isin("wb", "tieba"), last_segment(trim_ws(F.col("ref"))))
        .otherwise(F.col("r.post_id")).alias("post_id")).where(F.col("post_id").isNotNull())
    wanted = chosen.unionByName(short).unionByName(named).distinct()
    key = ["platform", "post_id"]
    api = unified_posts_with_order(captures.where(F.col("kind").isin("detail", "video_detail"))).join(wanted, key, "left_semi")
    page = page_posts(pages).join(wanted, key, "left_semi").join(api, key, "left_anti")
    return api.withColumn("detail", F.lit("api")).unionByName(page.withColumn("detail", F.lit("page")))


def _marked_new(posts: DataFrame, note_store: DataFrame) -> DataFrame:
    return (posts.join(_stored(note_store), ["platform", "post_id"], "left")
            .withColumn("is_new", F.col("_stored").isNull()).drop("_stored", "_at"))


def detail_crawl_store(spark: SparkSession, root: str) -> DataFrame:
    """The referenced posts in full, and whether each is new to the store."""
    t = Tables(spark, root)
    return _marked_new(detail_posts(t.post_refs, t.short_links, t.captures, t.page_captures), t.note_store)


def run_detail_crawl(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Detail mode with its write: the upserted post table under ``out``."""
    t = Tables(spark, root)
    posts = cut_lineage(detail_posts(t.post_refs, t.short_links, t.captures, t.page_captures))
    store_posts(t.note_store, posts, out)
    return _marked_new(posts, t.note_store)


# ---- creator mode -------------------------------------------------------------------------------

def creator_profiles(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Unified creator profiles, each from its latest capture: an API
    response or, on xhs, zhihu and tieba, a profile page."""
    maps = dict(unify.CREATOR_MAPS, zhihu=dict(unify.CREATOR_MAPS["zhihu"], user_id="url_token"))
    sources = {"xhs": xhs.page_creators(pages)[0], "zhihu": zhihu.page_creators(pages), "tieba": tieba.records(pages, "creators")}
    on_pages = [unify.creators(df.withColumnRenamed("page_id", "capture_id"), p, maps[p]) for p, df in sources.items()]
    every = unify.union_all([unify.all_creators(captures), *on_pages])
    return latest_per_key(every, ["platform", "user_id"], ["capture_id"])


def tieba_feed(pages: DataFrame) -> DataFrame:
    """The threads that tieba creator pages list, at their first place."""
    listed = tieba.records(pages, "creator_threads").select(
        F.lit("tieba").alias("platform"), param(F.col("creator_link"), "id").alias("creator_id"),
        F.col("note_id").alias("post_id"), "page_id", "pos").where(F.col("post_id").isNotNull())
    first = earliest_per_key(listed, ["platform", "creator_id", "post_id"], ["page_id", "pos"])
    return ordinal(first, ["page_id", "pos"], ["page_id"], "rank", partition=["platform", "creator_id"]).select(
        "platform", "creator_id", "post_id", F.col("rank").cast("int"))


def creator_feeds(refs: DataFrame, captures: DataFrame, pages: DataFrame) -> DataFrame:
    """The posts of the referenced creators, in the order of their feeds."""
    creator = F.when(F.col("platform") == "tieba", param(F.col("ref"), "id")).otherwise(creator_ref(F.col("platform"), F.col("ref")))
    wanted = (refs.where(F.col("entity") == "creator").select("platform", creator.alias("creator_id"))
              .where(F.col("creator_id").isNotNull()).distinct())
    return selection.owner_feed(captures).unionByName(tieba_feed(pages)).join(wanted, ["platform", "creator_id"], "left_semi")


def creator_crawl_store(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the referenced creators' feeds with the creator's profile
    and whether each post is new to the store."""
    t = Tables(spark, root)
    feed = creator_feeds(t.post_refs, t.captures, t.page_captures)
    prof = creator_profiles(t.captures, t.page_captures).select(
        "platform", F.col("user_id").alias("creator_id"), "nickname", "fans")
    return (feed.join(prof, ["platform", "creator_id"], "left")
            .join(_stored(t.note_store), ["platform", "post_id"], "left")
            .select("platform", "creator_id", "nickname", "fans", "post_id", "rank",
                    F.col("_stored").isNull().alias("is_new")))


def run_creator_crawl(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Creator mode with its writes: the profiles of the referenced creators
    and the post table with their posts upserted, both under ``out``."""
    t = Tables(spark, root)
    feed = cut_lineage(creator_crawl_store(spark, root))
    creators = feed.select("platform", F.col("creator_id").alias("user_id")).distinct()
    profiles = creator_profiles(t.captures, t.page_captures).join(creators, ["platform", "user_id"], "left_semi")
    sinks.write_version(profiles.drop("capture_id"), f"{out}/creators")
    posts = unified_posts_with_order(t.captures.where(F.col("kind") == "creator_feed"))
    store_posts(t.note_store, posts.join(feed, ["platform", "post_id"], "left_semi"), out)
    return feed


# ---- comments ---------------------------------------------------------------------------------------

def comment_store_columns() -> dict:
    """Stored comment table columns from unified comments."""
    return {
        "comment_id": F.col("comment_id"), "platform": F.col("platform"), "post_id": F.col("post_id"),
        "parent_comment_id": F.col("parent_comment_id"), "user_id": F.col("author_id"),
        "nickname": F.col("nickname"), "content": F.col("content"),
        "create_time": _epoch_as_stored(F.col("created_at")), "like_count": F.col("like_count"),
        "sub_comment_count": F.col("sub_comment_count"), "ip_location": place_name(F.col("ip_location")),
    }


def collected_comments(captures: DataFrame, posts: DataFrame, budget: int = 500) -> DataFrame:
    """Comments of the selected posts: dy roots under the per-post budget,
    other platforms' first ``budget`` roots per post by page, capture and
    position. All replies of a kept root come with it, those to other replies
    too."""
    meta = captures.select("capture_id", "page_no", F.unix_millis("captured_at").alias("_at")) \
        .dropDuplicates(["capture_id"])
    post = ["platform", "post_id"]
    # Normalised once and stored: the comments feed the root ranking, the
    # threads and the result.
    c = cut_lineage(unify.all_comments(captures).join(meta, "capture_id").join(posts.select(*post).distinct(), post, "left_semi"))
    roots = c.where(F.col("parent_comment_id").isNull())
    first = earliest_per_key(roots.select(*post, "comment_id", "page_no", "capture_id"), [*post, "comment_id"], ["page_no", "capture_id"])
    ranked = ordinal(first, ["page_no", "capture_id", "comment_id"], ["page_no"], "_r", partition=post)
    dy_kept = threads.thread_budget(captures, budget).select(F.lit("dy").alias("platform"), "post_id", "comment_id")
    kept = (ranked.where((F.col("platform") != "dy") & (F.col("_r") <= budget))
            .select(*post, "comment_id").unionByName(dy_kept).distinct())
    replies = threads.thread_roots(c).join(kept.withColumnRenamed("comment_id", "root_id"), [*post, "root_id"], "left_semi")
    return c.join(kept.unionByName(replies.drop("root_id")).distinct(), [*post, "comment_id"], "left_semi")


def comments_as_stored(comments: DataFrame) -> DataFrame:
    """Unified comments in the stored comment table's columns, with a write
    order (``capture_id``) and time (``_at``) for upserts."""
    return comments.select(*[c.alias(n) for n, c in comment_store_columns().items()], "capture_id", "_at",
                           F.col("_at").alias("last_modify_ts"))


def store_comments(comment_store: DataFrame, comments: DataFrame) -> DataFrame:
    """The stored comment table with collected ``comments`` upserted by
    (platform, comment_id)."""
    supplied = [n for n in comment_store_columns() if n not in ("comment_id", "platform")] + ["last_modify_ts"]
    return merge.upsert_rows(comment_store, comments_as_stored(comments), supplied, key=["platform", "comment_id"], keep_known=True)


def comment_crawl_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored comment table after a crawl of the stored posts' comments."""
    t = Tables(spark, root)
    return store_comments(t.comment_store, collected_comments(t.captures, t.note_store))


def run_comment_crawl(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Collect the comments of the stored posts and upsert them into the comment
    table kept under ``out``, which starts as a copy of the stored one. Returns
    the collected comments."""
    t = Tables(spark, root)
    comments = collected_comments(t.captures, t.note_store)
    _upsert(t.comment_store, comments_as_stored(comments), f"{out}/comment_store", ["platform", "comment_id"], list(comment_store_columns()))
    return comments
