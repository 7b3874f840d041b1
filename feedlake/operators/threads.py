"""Comment chains: page trimming, per-post budgets, reply attachment and
per-post ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.values import first_digits
from feedlake.operators import dy
from feedlake.operators.common import earliest_per_key, latest_per_key, ordinal, rows_at_min
from feedlake.session import cut_lineage
from feedlake.sources.captures import explode_items, parsed, successful


def first_capture_per_page(pages: DataFrame, chain: list[str]) -> DataFrame:
    """One capture per (chain, page_no): the smallest capture_id."""
    return rows_at_min(pages, [*chain, "page_no"], "capture_id")


def dy_roots(captures: DataFrame) -> DataFrame:
    """Root comments of dy comment pages (belonging to the requested post)."""
    c = dy.comment_items(captures, ["comment_page"])
    return c.select("run_id", F.col("parent_id").alias("post_id"), "page_no", "capture_id", "pos",
                    F.col("it.cid").alias("comment_id")).dropDuplicates(["capture_id", "pos"])


def dy_replies(captures: DataFrame) -> DataFrame:
    """Comments of dy reply pages with the root they answer."""
    p = parsed(successful(captures, "dy", ["reply_page"]), dy.COMMENT_PAGE)
    items = explode_items(p, F.col("p.comments"))
    return items.select("run_id", F.col("parent_id").alias("post_id"), "root_id", "capture_id", "pos",
                        F.col("it.cid").alias("comment_id")).dropDuplicates(["capture_id", "pos"])


def attach_replies(captures: DataFrame, n: int = 500) -> DataFrame:
    """Kept roots (first n distinct per post by page, capture, position)
    and all captured replies of those roots."""
    roots = earliest_per_key(dy_roots(captures).select("post_id", "comment_id", "page_no", "capture_id", "pos"),
                             ["post_id", "comment_id"], ["page_no", "capture_id", "pos"])
    ranked = ordinal(roots, ["page_no", "capture_id", "pos"], ["page_no", "capture_id"], "_r",
                     partition=["post_id"])
    kept = ranked.where(F.col("_r") <= n).select("post_id", "comment_id")
    replies = (dy_replies(captures).select(F.col("root_id"), F.col("comment_id").alias("reply_id"))
               .join(kept.select("post_id", F.col("comment_id").alias("root_id")), "root_id")
               .select("post_id", F.col("reply_id").alias("comment_id"), "root_id")
               .join(kept, ["post_id", "comment_id"], "left_anti")
               .dropDuplicates(["post_id", "comment_id"]))
    return (kept.select("post_id", "comment_id", F.lit(None).cast("string").alias("root_id"),
                        F.lit(False).alias("is_reply"))
            .unionByName(replies.withColumn("is_reply", F.lit(True))))


def thread_budget(captures: DataFrame, n: int = 500) -> DataFrame:
    """Roots kept under the per-post budget: root j of page p is kept when
    j plus all roots and replies on earlier pages is at most n."""
    pages = successful(captures, "dy", ["comment_page"]).select("run_id", "parent_id", "page_no", "capture_id")
    first = first_capture_per_page(pages.dropDuplicates(["capture_id"]), ["run_id", "parent_id"])
    roots = dy_roots(captures).join(first.select("capture_id"), "capture_id", "left_semi")
    j = Window.partitionBy("capture_id").orderBy("pos")
    roots = roots.withColumn("j", F.row_number().over(j))
    replies = (dy_replies(captures).select("run_id", "root_id", "comment_id").distinct()
               .groupBy("run_id", "root_id").agg(F.count(F.lit(1)).alias("replies")))
    roots = roots.join(replies.withColumnRenamed("root_id", "comment_id"), ["run_id", "comment_id"], "left") \
        .fillna(0, ["replies"])
    per_page = roots.groupBy("run_id", "post_id", "page_no").agg(
        F.sum(1 + F.col("replies")).alias("_used"))
    before = Window.partitionBy("run_id", "post_id").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1)
    per_page = per_page.withColumn("_prior", F.coalesce(F.sum("_used").over(before), F.lit(0)))
    out = roots.join(per_page.select("run_id", "post_id", "page_no", "_prior"), ["run_id", "post_id", "page_no"])
    return (out.where(F.col("j") + F.col("_prior") <= n)
            .select("run_id", "post_id", "page_no", F.col("j").cast("int"), "comment_id",
                    F.col("replies").cast("bigint")))


def thread_roots(comments: DataFrame) -> DataFrame:
    """The root comment of every reply, ``root_id``, by ``platform``,
    ``post_id`` and ``comment_id``.

    Each reply points at the comment it answers. All pointers at replies move
    on to where those point, which halves the way to the root every time. A
    root that no page shows still counts; replies that answer one another in a
    ring have no root and no row."""
    key = ["platform", "post_id"]
    links = cut_lineage(comments.where("parent_comment_id <> comment_id").groupBy(*key, "comment_id")
                        .agg(F.max("parent_comment_id").alias("root_id")))
    longest = links.count()
    reach = 1
    while True:
        ahead = links.select(*key, F.col("comment_id").alias("root_id"), F.col("root_id").alias("_next"))
        on_the_way = links.join(ahead, [*key, "root_id"], "left")
        if on_the_way.where("_next is not null").isEmpty():
            return links
        if reach > longest:
            return on_the_way.where("_next is null").select(links.columns)
        links = cut_lineage(on_the_way.select(*key, "comment_id", F.coalesce("_next", "root_id").alias("root_id")))
        reach *= 2


def _page_markers(captures: DataFrame) -> DataFrame:
    """What tells where a chain of comment pages ends: ``_end`` on a last page,
    the number of items ``_n`` and the offset ``_off`` of the next page."""
    body, plat = F.col("body"), F.col("platform")
    cursor = F.get_json_object(body, "$.data.cursor")
    end = (F.when(plat == "xhs", F.get_json_object(body, "$.data.has_more") == "false")
           .when(plat == "dy", F.get_json_object(body, "$.has_more") == "0")
           .when(plat == "ks", F.get_json_object(body, "$.data.visionCommentList.pcursorV2") == "no_more")
           .when(plat == "wb", F.get_json_object(body, "$.data.max_id") == "0")
           .when(plat == "bili", cursor.isNull() | ~cursor.startswith("{")
                 | (F.get_json_object(body, "$.data.cursor.is_end") == "true"))
           .when(plat == "zhihu", F.get_json_object(body, "$.paging.is_end") == "true"))
    offset = F.regexp_extract(F.get_json_object(body, "$.paging.next"), r"[?&]offset=([^&#]*)", 1)
    return successful(captures, kinds=["comment_page"]).select(
        "run_id", "platform", "parent_id", "page_no", "capture_id", F.coalesce(end, F.lit(False)).alias("_end"),
        F.coalesce(F.json_array_length(F.get_json_object(body, "$.data")), F.lit(0)).alias("_n"), F.nullif(offset, F.lit("")).alias("_off"))


def trim_page_chain(captures: DataFrame) -> DataFrame:
    """Comment pages of each chain up to and including the first end
    marker; zhihu chains also stop before an empty page or a repeated
    offset. A page without an offset doesn't end its chain."""
    chain = ["run_id", "platform", "parent_id"]
    c = earliest_per_key(_page_markers(captures), [*chain, "page_no"], ["capture_id"])
    order = Window.partitionBy(*chain).orderBy("page_no")
    repeated = F.coalesce(F.col("_off") == F.lag("_off").over(order), F.lit(False))
    c = c.withColumn("_stop", (F.col("platform") == "zhihu") & ((F.col("_n") == 0) | repeated))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    c = (c.withColumn("_ended", F.coalesce(F.max(F.col("_end").cast("int")).over(prior), F.lit(0)))
         .withColumn("_stopped", F.max(F.col("_stop").cast("int")).over(upto)))
    return (c.where((F.col("_ended") == 0) & (F.col("_stopped") == 0))
            .select("capture_id", "run_id", "platform", "parent_id", "page_no"))


def rank_comments(comments: DataFrame, n: int = 10, order: str = "likes") -> DataFrame:
    """Top n comments per post. With ``order`` likes, the most liked come first,
    then the newest; with time, the newest, then the most liked."""
    latest = latest_per_key(comments.select("platform", "comment_id", "post_id", "like_count",
                                            "create_time", "last_modify_ts"),
                            ["platform", "comment_id"], ["last_modify_ts"])
    first = [F.desc("likes"), F.desc("create_time")]
    w = Window.partitionBy("platform", "post_id").orderBy(*(first if order == "likes" else first[::-1]), "comment_id")
    ranked = latest.withColumn("likes", first_digits(F.col("like_count"))) \
        .withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("platform", "post_id", F.col("rank").cast("int"),
                                                   "comment_id", "likes")


def comments_of_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments of the selected posts, each kept once."""
    return comments.join(posts.select("platform", "post_id").distinct(), ["platform", "post_id"], "left_semi")


def comment_threads(comments: DataFrame) -> DataFrame:
    """Each post's comments as threads: ``thread_no`` counts the threads of a
    post from 1, newest first; ``pos`` is 0 for the root and counts the
    replies to it in order of time. Missing times come last."""
    cols = ["platform", "comment_id", "post_id", "parent_comment_id", "create_time", "content", "last_modify_ts"]
    latest = latest_per_key(comments.select(*cols), ["platform", "comment_id"], ["last_modify_ts"])
    parent = F.coalesce("parent_comment_id", F.lit(""))
    c = latest.withColumn("_root", parent.isin("", "0") | (parent == F.col("comment_id")))
    c = c.withColumn("thread_id", F.when(F.col("_root"), F.col("comment_id")).otherwise(parent)) \
        .drop("parent_comment_id", "last_modify_ts")

    def day(time: str) -> Column:
        return F.floor(F.col(time) / 86_400)

    last = F.lit(2 ** 62)
    thread = ["platform", "post_id", "thread_id"]
    threads = c.groupBy(*thread).agg(
        F.when(F.max("_root"), F.max(F.when(F.col("_root"), F.col("create_time"))))
        .otherwise(F.min("create_time")).alias("_time"))
    threads = ordinal(threads, [F.col("_time").desc_nulls_last(), F.col("thread_id")],
                      [F.coalesce(-day("_time"), last)], "thread_no", partition=["platform", "post_id"])
    replies = ordinal(c.where(~F.col("_root")), [F.col("create_time").asc_nulls_last(), F.col("comment_id")],
                      [F.coalesce(day("create_time"), last)], "pos", partition=thread)
    placed = c.where("_root").withColumn("pos", F.lit(0).cast("bigint")).unionByName(replies)
    return placed.join(threads.drop("_time"), thread).select(
        "platform", "comment_id", "post_id", F.col("thread_no").cast("int"), F.col("pos").cast("int"), "thread_id", "content")
