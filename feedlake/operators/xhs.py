"""xhs payloads to note, comment and creator records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.values import is_json_object
from feedlake.sources.captures import audit_ms, explode_items, parsed, successful

NOTE = """note_id STRING, type STRING, title STRING, `desc` STRING, time STRING,
 last_update_time STRING, ip_location STRING, xsec_token STRING,
 user STRUCT<user_id: STRING, nickname: STRING, avatar: STRING>,
 interact_info STRUCT<liked_count: STRING, collected_count: STRING, comment_count: STRING,
   share_count: STRING>,
 image_list ARRAY<STRUCT<url: STRING, url_default: STRING>>,
 tag_list ARRAY<STRUCT<name: STRING, type: STRING>>,
 video STRUCT<consumer: STRUCT<origin_video_key: STRING, originVideoKey: STRING>,
   media: STRUCT<stream: STRUCT<h264: ARRAY<STRUCT<master_url: STRING>>>>>"""
DETAIL = f"data STRUCT<items: ARRAY<STRUCT<note_card: STRUCT<{NOTE}>>>>"

_COMMENT_FIELDS = """id STRING, note_id STRING, content STRING, create_time STRING,
 ip_location STRING, like_count STRING, sub_comment_count STRING,
 user_info STRUCT<user_id: STRING, nickname: STRING, image: STRING>,
 pictures ARRAY<STRUCT<url_default: STRING>>, target_comment STRUCT<id: STRING>"""
COMMENT_PAGE = (f"data STRUCT<comments: ARRAY<STRUCT<{_COMMENT_FIELDS}, "
                f"sub_comments: ARRAY<STRUCT<{_COMMENT_FIELDS}>>>>, has_more STRING>")

SEARCH_PAGE = """data STRUCT<has_more: STRING, items: ARRAY<STRUCT<id: STRING,
 model_type: STRING, xsec_token: STRING, xsec_source: STRING>>>"""

VIDEO_CDN = "http://sns-video-bd.xhscdn.com/"
NOTE_URL = "https://www.xiaohongshu.com/explore/"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def title_or_desc(title: Column, desc: Column) -> Column:
    """An empty title falls back to the first 255 characters of desc."""
    return F.when(F.coalesce(title, F.lit("")) == "", F.substring(desc, 1, 255)).otherwise(title)


def video_urls(n: Column) -> Column:
    """Video URLs of a video note: the CDN key URL, else every h264
    master URL; empty for other types."""
    key = F.coalesce(_nonempty(n["video"]["consumer"]["origin_video_key"]),
                     _nonempty(n["video"]["consumer"]["originVideoKey"]))
    h264 = F.transform(F.coalesce(n["video"]["media"]["stream"]["h264"], F.array()),
                       lambda v: v["master_url"])
    h264 = F.filter(h264, lambda u: u.isNotNull())
    urls = F.when(key.isNotNull(), F.array(F.concat(F.lit(VIDEO_CDN), key))).otherwise(h264)
    return F.when(n["type"] == "video", urls).otherwise(F.array().cast("array<string>"))


def image_urls(n: Column) -> Column:
    """Each image's default URL, or its plain URL when that is empty."""
    imgs = F.coalesce(n["image_list"], F.array())
    return F.transform(imgs, lambda i: F.coalesce(_nonempty(i["url_default"]), i["url"]))


def note_url(note_id: Column, token: Column) -> Column:
    return F.concat(F.lit(NOTE_URL), note_id, F.lit("?xsec_token="), F.coalesce(token, F.lit("")),
                    F.lit("&xsec_source=pc_search"))


def note_cards(captures: DataFrame) -> DataFrame:
    """``n``: the note card of each successful xhs detail capture."""
    c = parsed(successful(captures, "xhs", ["detail"]), DETAIL)
    return (c.withColumn("n", F.try_element_at(F.col("p.data.items"), F.lit(1))["note_card"])
            .where(F.col("n").isNotNull()).drop("p"))


def notes(captures: DataFrame) -> DataFrame:
    """Stored xhs note shape, one row per detail capture."""
    n = F.col("n")
    ii = n["interact_info"]
    tags = F.filter(F.coalesce(n["tag_list"], F.array()), lambda t: t["type"] == "topic")
    out = note_cards(captures).select(
        "capture_id",
        n["note_id"].alias("note_id"), n["type"].alias("type"),
        title_or_desc(n["title"], n["desc"]).alias("title"), n["desc"].alias("desc"),
        F.array_join(video_urls(n), ",").alias("video_url"),
        n["time"].try_cast("bigint").alias("time"),
        n["last_update_time"].try_cast("bigint").alias("last_update_time"),
        n["user"]["user_id"].alias("user_id"), n["user"]["nickname"].alias("nickname"),
        n["user"]["avatar"].alias("avatar"),
        ii["liked_count"].alias("liked_count"), ii["collected_count"].alias("collected_count"),
        ii["comment_count"].alias("comment_count"), ii["share_count"].alias("share_count"),
        n["ip_location"].alias("ip_location"),
        F.array_join(image_urls(n), ",").alias("image_list"),
        F.array_join(F.transform(tags, lambda t: t["name"]), ",").alias("tag_list"),
        note_url(n["note_id"], n["xsec_token"]).alias("note_url"),
        F.col("source_keyword"), n["xsec_token"].alias("xsec_token"),
        audit_ms().alias("last_modify_ts"))
    return out.dropDuplicates(["capture_id"])


def _comment_cols(it: Column) -> list[Column]:
    pics = F.transform(F.coalesce(it["pictures"], F.array()), lambda p: p["url_default"])
    return [
        it["id"].alias("comment_id"),
        it["create_time"].try_cast("bigint").alias("create_time"),
        it["ip_location"].alias("ip_location"), it["note_id"].alias("note_id"),
        it["content"].alias("content"),
        it["user_info"]["user_id"].alias("user_id"), it["user_info"]["nickname"].alias("nickname"),
        it["user_info"]["image"].alias("avatar"),
        it["sub_comment_count"].alias("sub_comment_count"),
        F.array_join(pics, ",").alias("pictures"),
        F.coalesce(it["target_comment"]["id"], F.lit("0")).alias("parent_comment_id"),
        it["like_count"].alias("like_count"),
    ]


def comments(captures: DataFrame) -> DataFrame:
    return comment_rows(captures).fillna("0", ["sub_comment_count", "like_count"])


def comment_rows(captures: DataFrame) -> DataFrame:
    """Roots, inline replies (comment pages) and paged replies, with the
    counters as given."""
    c = parsed(successful(captures, "xhs", ["comment_page", "reply_page"]), COMMENT_PAGE)
    top = explode_items(c, F.col("p.data.comments"))
    inline = explode_items(top.where(F.col("kind") == "comment_page")
                           .select("capture_id", "captured_at", F.col("it.sub_comments").alias("subs")),
                           F.col("subs"))
    rows = (top.select("capture_id", "captured_at", *_comment_cols(F.col("it")))
            .unionByName(inline.select("capture_id", "captured_at", *_comment_cols(F.col("it")))))
    return (rows.where(F.col("comment_id").isNotNull())
            .withColumn("last_modify_ts", audit_ms()).drop("captured_at")
            .dropDuplicates(["capture_id", "comment_id"]))


def search_items(captures: DataFrame) -> DataFrame:
    """Note hits of successful search pages (``model_type`` note)."""
    c = parsed(successful(captures, "xhs", ["search_page"]), SEARCH_PAGE)
    hits = F.filter(F.coalesce(F.col("p.data.items"), F.array()),
                    lambda i: i["model_type"] == "note")
    return c.withColumn("hits", hits)


# ---- page state -----------------------------------------------------------

STATE = r"(?s)window\.__INITIAL_STATE__\s*=\s*(.*?)</script>"
BARE_UNDEFINED = r"(?<=[:\[,])(\s*)undefined(?=\s*[,}\]])"

PAGE_NOTE = """noteId STRING, type STRING, title STRING, `desc` STRING, time STRING,
 ipLocation STRING, xsecToken STRING,
 user STRUCT<userId: STRING, nickname: STRING, avatar: STRING>,
 interactInfo STRUCT<likedCount: STRING, collectedCount: STRING, commentCount: STRING,
   shareCount: STRING>"""
PAGE_NOTE_STATE = f"note STRUCT<noteDetailMap: MAP<STRING, STRUCT<note: STRUCT<{PAGE_NOTE}>>>>"
PAGE_USER_STATE = """user STRUCT<userPageData: STRUCT<
 basicInfo: STRUCT<nickname: STRING, gender: STRING, images: STRING, `desc`: STRING,
   ipLocation: STRING>,
 interactions: ARRAY<STRUCT<type: STRING, count: STRING>>,
 tags: ARRAY<STRUCT<tagType: STRING, name: STRING>>>>"""


def page_state(html: Column, undefined_as: str) -> Column:
    """The embedded state text, with bare ``undefined`` replaced."""
    raw = F.regexp_extract(html, STATE, 1)
    raw = F.regexp_replace(raw, r";?\s*$", "")
    return F.regexp_replace(raw, BARE_UNDEFINED, "$1" + undefined_as)


def url_last_segment(url: Column) -> Column:
    path = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), "/+$", "")
    return F.substring_index(path, "/", -1)


def page_notes(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Note records from note pages' embedded state, renamed to API names;
    and the pages whose state is unreadable (``reason``)."""
    p = (pages.where((F.col("platform") == "xhs") & (F.col("kind") == "note_page")
                     & (F.col("status") == 200))
         .withColumn("state", page_state(F.col("html"), '""')))
    readable = is_json_object(F.col("state"))
    rejects = p.where(~readable).select("page_id", "url", F.lit("no_state").alias("reason"))
    ok = p.where(readable).withColumn("s", F.from_json("state", PAGE_NOTE_STATE))
    n = F.element_at(F.col("s.note.noteDetailMap"), url_last_segment(F.col("url")))["note"]
    ii = n["interactInfo"]
    out = ok.withColumn("n", n).where(F.col("n").isNotNull()).select(
        "page_id", "captured_at",
        F.col("n.noteId").alias("note_id"), F.col("n.type").alias("type"),
        F.col("n.title").alias("title"), F.col("n.desc").alias("desc"),
        F.col("n.time").try_cast("bigint").alias("time"),
        F.col("n.ipLocation").alias("ip_location"), F.col("n.xsecToken").alias("xsec_token"),
        F.col("n.user.userId").alias("user_id"), F.col("n.user.nickname").alias("nickname"),
        ii["likedCount"].alias("liked_count"), ii["commentCount"].alias("comment_count"))
    return out, rejects


def page_creators(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creator records from profile pages' embedded state; and rejects."""
    p = (pages.where((F.col("platform") == "xhs") & (F.col("kind") == "creator_page")
                     & (F.col("status") == 200))
         .withColumn("state", page_state(F.col("html"), "null")))
    s = F.from_json("state", PAGE_USER_STATE)
    p = p.withColumn("u", F.when(is_json_object(F.col("state")), s["user"]["userPageData"]))
    rejects = p.where(F.col("u").isNull()).select("page_id", "url", F.lit("no_state").alias("reason"))
    u = F.col("u")
    inter = F.coalesce(u["interactions"], F.array())

    def counter(kind: str) -> Column:
        last = F.try_element_at(F.filter(inter, lambda i: i["type"] == kind), F.lit(-1))
        return F.coalesce(last["count"], F.lit("0"))

    tags = F.filter(F.coalesce(u["tags"], F.array()), lambda t: t["tagType"].isNotNull())
    # Last entry wins for a repeated tag type.
    last_tags = F.filter(tags, lambda t, i: ~F.exists(
        F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
        lambda o: o["tagType"] == t["tagType"]))
    gender = (F.when(u["basicInfo"]["gender"] == "0", "Male")
              .when(u["basicInfo"]["gender"] == "1", "Female"))
    out = p.where(u.isNotNull()).select(
        "page_id", url_last_segment(F.col("url")).alias("user_id"),
        u["basicInfo"]["nickname"].alias("nickname"), gender.alias("gender"),
        u["basicInfo"]["images"].alias("avatar"), u["basicInfo"]["desc"].alias("desc"),
        u["basicInfo"]["ipLocation"].alias("ip_location"),
        counter("follows").alias("follows"), counter("fans").alias("fans"),
        counter("interaction").alias("interaction"),
        F.map_from_entries(F.transform(last_tags, lambda t: F.struct(t["tagType"], t["name"])))
        .alias("tag_list"),
        audit_ms().alias("last_modify_ts"))
    return out, rejects
