"""dy payloads to post, comment and creator records, and media URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.sources.captures import audit_ms, explode_items, parsed, successful

URL_LIST = "STRUCT<url_list: ARRAY<STRING>, uri: STRING>"
AWEME = f"""aweme_id STRING, `desc` STRING, create_time STRING, ip_label STRING,
 author STRUCT<uid: STRING, nickname: STRING, sec_uid: STRING>,
 statistics STRUCT<digg_count: STRING, collect_count: STRING, comment_count: STRING,
   share_count: STRING>,
 video STRUCT<play_addr_h264: {URL_LIST}, play_addr_256: {URL_LIST}, play_addr: {URL_LIST},
   raw_cover: {URL_LIST}, origin_cover: {URL_LIST}>,
 music STRUCT<play_url: {URL_LIST}>,
 images ARRAY<{URL_LIST}>"""
DETAIL = f"aweme_detail STRUCT<{AWEME}>"
SEARCH_PAGE = (f"data ARRAY<STRUCT<aweme_info: STRUCT<{AWEME}>, "
               f"aweme_mix_info: STRUCT<mix_items: ARRAY<STRUCT<{AWEME}>>>>>")
FEED = f"aweme_list ARRAY<STRUCT<{AWEME}>>"
POSTS = f"{DETAIL}, {SEARCH_PAGE}, {FEED}"

COMMENT = """cid STRING, aweme_id STRING, text STRING, create_time STRING, digg_count STRING,
 reply_comment_total STRING, ip_label STRING, user STRUCT<uid: STRING, nickname: STRING>"""
COMMENT_PAGE = f"comments ARRAY<STRUCT<{COMMENT}>>, has_more STRING, cursor STRING"

PROFILE = """user STRUCT<nickname: STRING, gender: STRING, avatar_300x300: STRUCT<uri: STRING>,
 signature: STRING, ip_location: STRING, following_count: STRING, max_follower_count: STRING,
 total_favorited: STRING, aweme_count: STRING>"""

AVATAR_PREFIX = "https://p3-pc.douyinpic.com/img/"
AVATAR_SUFFIX = "~c5_300x300.jpeg?from=2956013662"


def search_hits_of(p: Column) -> Column:
    """Each search item's ``aweme_info``, else its first mix item."""
    items = F.coalesce(p["data"], F.array())
    hits = F.transform(items, lambda i: F.coalesce(
        i["aweme_info"], F.try_element_at(i["aweme_mix_info"]["mix_items"], F.lit(1))))
    return F.filter(hits, lambda h: h.isNotNull())


def post_items(captures: DataFrame) -> DataFrame:
    """``it``: every post of detail, search and creator-feed captures."""
    c = parsed(successful(captures, "dy", ["detail", "search_page", "creator_feed"]), POSTS)
    arr = (F.when(F.col("kind") == "detail", F.array(F.col("p.aweme_detail")))
           .when(F.col("kind") == "search_page", search_hits_of(F.col("p")))
           .otherwise(F.coalesce(F.col("p.aweme_list"), F.array())))
    return explode_items(c, F.filter(arr, lambda a: a.isNotNull()))


def post_fields(it: Column) -> list[Column]:
    s = it["statistics"]
    return [
        it["aweme_id"].alias("aweme_id"), it["desc"].alias("title"), it["desc"].alias("desc"),
        it["create_time"].try_cast("bigint").alias("create_time"),
        it["author"]["uid"].alias("user_id"), it["author"]["nickname"].alias("nickname"),
        s["digg_count"].alias("liked_count"), s["collect_count"].alias("collected_count"),
        s["comment_count"].alias("comment_count"), s["share_count"].alias("share_count"),
        it["ip_label"].alias("ip_location"),
    ]


def posts(captures: DataFrame) -> DataFrame:
    """Eleven-field post record per (capture, post)."""
    out = post_items(captures).select("capture_id", *post_fields(F.col("it")), "source_keyword")
    return out.where(F.col("aweme_id").isNotNull()).dropDuplicates(["capture_id", "aweme_id"])


def detail_posts(captures: DataFrame) -> DataFrame:
    """``a``: the aweme of each successful detail capture."""
    c = parsed(successful(captures, "dy", ["detail"]), DETAIL)
    return c.withColumn("a", F.col("p.aweme_detail")).where(F.col("a").isNotNull()).drop("p")


def comment_items(captures: DataFrame, kinds=("comment_page", "reply_page")) -> DataFrame:
    """``it``: comments of comment/reply pages that belong to the requested
    post (a comment naming another post is dropped)."""
    c = parsed(successful(captures, "dy", list(kinds)), COMMENT_PAGE)
    items = explode_items(c, F.col("p.comments"))
    return items.where(F.col("it.aweme_id") == F.col("parent_id"))


def comments(captures: DataFrame) -> DataFrame:
    return comment_rows(captures).drop("nickname").fillna("0", ["like_count"])


def comment_rows(captures: DataFrame) -> DataFrame:
    """Comments with their authors' names and the counters as given."""
    it = F.col("it")
    out = comment_items(captures).select(
        "capture_id", it["cid"].alias("comment_id"), it["aweme_id"].alias("aweme_id"),
        it["text"].alias("content"), it["create_time"].try_cast("bigint").alias("create_time"),
        it["user"]["uid"].alias("user_id"), it["user"]["nickname"].alias("nickname"),
        it["digg_count"].alias("like_count"),
        it["reply_comment_total"].alias("sub_comment_count"),
        it["ip_label"].alias("ip_location"),
        F.when(F.col("kind") == "reply_page", F.col("root_id")).alias("parent_comment_id"))
    return out.where(F.col("comment_id").isNotNull()).dropDuplicates(["capture_id", "comment_id"])


def creators(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "dy", ["creator_profile"]), PROFILE)
    u = F.col("p.user")
    gender = (F.when(u["gender"] == "1", "Male").when(u["gender"] == "2", "Female")
              .otherwise("Unknown"))
    out = c.where(u.isNotNull()).select(
        "capture_id", F.col("parent_id").alias("user_id"), u["nickname"].alias("nickname"),
        gender.alias("gender"),
        F.concat(F.lit(AVATAR_PREFIX), u["avatar_300x300"]["uri"], F.lit(AVATAR_SUFFIX)).alias("avatar"),
        u["signature"].alias("desc"), u["ip_location"].alias("ip_location"),
        u["following_count"].alias("follows"), u["max_follower_count"].alias("fans"),
        u["total_favorited"].alias("interaction"), u["aweme_count"].alias("videos_count"),
        audit_ms().alias("last_modify_ts"))
    return out.dropDuplicates(["capture_id"])


# ---- media URLs -------------------------------------------------------------

def _first_nonempty_list(*lists: Column) -> Column:
    picks = [F.when(F.size(F.coalesce(x, F.array())) > 0, x) for x in lists]
    return F.coalesce(*picks)


def video_url(a: Column) -> Column:
    """Last URL of the first non-empty play list, when it has two or more."""
    v = a["video"]
    chosen = _first_nonempty_list(v["play_addr_h264"]["url_list"], v["play_addr_256"]["url_list"],
                                  v["play_addr"]["url_list"])
    return F.when(F.size(chosen) >= 2, F.element_at(chosen, -1))


def image_urls(a: Column) -> Column:
    imgs = F.coalesce(a["images"], F.array())
    return F.transform(imgs, lambda i: F.try_element_at(i["url_list"], F.lit(-1)))


def cover_url(a: Column) -> Column:
    v = a["video"]
    return F.coalesce(F.try_element_at(v["raw_cover"]["url_list"], F.lit(2)),
                      F.try_element_at(v["origin_cover"]["url_list"], F.lit(2)))


def media_urls(captures: DataFrame) -> DataFrame:
    a = F.col("a")
    out = detail_posts(captures).select(
        "capture_id", a["aweme_id"].alias("aweme_id"), image_urls(a).alias("image_urls"),
        cover_url(a).alias("cover_url"), video_url(a).alias("video_url"),
        a["music"]["play_url"]["uri"].alias("music_url"))
    return out.dropDuplicates(["capture_id"])
