"""wb payloads to note, comment and creator records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import strip_inline_tags
from feedlake.functions.values import china_offset_text, is_json_object, parse_offset_time
from feedlake.sources.captures import audit_ms, explode_items, parsed, successful

USER = "STRUCT<id: STRING, screen_name: STRING, gender: STRING, profile_url: STRING, profile_image_url: STRING>"
MBLOG = f"""id STRING, text STRING, created_at STRING, attitudes_count STRING,
 comments_count STRING, reposts_count STRING, region_name STRING, isLongText STRING,
 pics ARRAY<STRING>, user {USER}"""
CARD = f"card_type STRING, mblog STRUCT<{MBLOG}>"
CARDS = f"data STRUCT<cards: ARRAY<STRUCT<{CARD}, card_group: ARRAY<STRUCT<{CARD}>>>>>"

_COMMENT = f"""id STRING, rootid STRING, text STRING, created_at STRING, total_number STRING,
 like_count STRING, source STRING, user {USER}"""
COMMENT_PAGE = (f"data STRUCT<data: ARRAY<STRUCT<{_COMMENT}, "
                f"comments: ARRAY<STRUCT<{_COMMENT}>>>>, max_id STRING>")
PROFILE = """data STRUCT<userInfo: STRUCT<screen_name: STRING, gender: STRING, avatar_hd: STRING,
 description: STRING, source: STRING, follow_count: STRING, followers_count: STRING>>"""

NOTE_URL = "https://m.weibo.cn/detail/"


def flatten_cards(captures: DataFrame) -> DataFrame:
    """Post cards of search pages (top level and one level down in card
    groups, parent first) and creator feeds (top level only), numbered per
    capture: ``pos``, ``nested`` and ``mblog``."""
    c = parsed(successful(captures, "wb", ["search_page", "creator_feed"]), CARDS)
    search = F.col("kind") == "search_page"

    def yielded(card: Column) -> Column:
        top = F.when(card["card_type"] == "9",
                     F.array(F.struct(F.lit(False).alias("nested"), card["mblog"].alias("mblog"))))
        group = F.when(search, F.transform(
            F.filter(F.coalesce(card["card_group"], F.array()), lambda g: g["card_type"] == "9"),
            lambda g: F.struct(F.lit(True).alias("nested"), g["mblog"].alias("mblog"))))
        empty = F.array().cast("array<struct<nested:boolean,mblog:struct<" + _mblog_type() + ">>>")
        return F.concat(F.coalesce(top, empty), F.coalesce(group, empty))

    cards = F.flatten(F.transform(F.coalesce(F.col("p.data.cards"), F.array()), yielded))
    return explode_items(c, cards, "card").select("*", F.col("card.nested").alias("nested"),
                                                  F.col("card.mblog").alias("mblog"))


def _mblog_type() -> str:
    return ("id:string,text:string,created_at:string,attitudes_count:string,comments_count:string,"
            "reposts_count:string,region_name:string,isLongText:string,pics:array<string>,user:struct<id:string,"
            "screen_name:string,gender:string,profile_url:string,profile_image_url:string>")


def location_from_region(region: Column) -> Column:
    return F.coalesce(F.regexp_replace(region, r"^发布于\s?", ""), F.lit(""))


def location_from_source(source: Column) -> Column:
    return F.coalesce(F.replace(source, F.lit("来自"), F.lit("")), F.lit(""))


def user_cols(u: Column) -> list[Column]:
    return [u["id"].alias("user_id"), u["screen_name"].alias("nickname"), u["gender"].alias("gender"),
            u["profile_url"].alias("profile_url"), u["profile_image_url"].alias("avatar")]


def note_fields(m: Column) -> list[Column]:
    ts = parse_offset_time(m["created_at"])
    return [
        m["id"].alias("note_id"), strip_inline_tags(m["text"]).alias("content"),
        F.unix_seconds(ts).alias("create_time"), china_offset_text(ts).alias("create_date_time"),
        m["attitudes_count"].alias("liked_count"), m["comments_count"].alias("comments_count"),
        m["reposts_count"].alias("shared_count"), location_from_region(m["region_name"]).alias("ip_location"),
        F.concat(F.lit(NOTE_URL), m["id"]).alias("note_url"), *user_cols(m["user"]),
    ]


def notes(captures: DataFrame) -> DataFrame:
    out = flatten_cards(captures).select("capture_id", *note_fields(F.col("mblog")), "source_keyword",
                                         audit_ms().alias("last_modify_ts"))
    return out.where(F.col("note_id").isNotNull()).dropDuplicates(["capture_id", "note_id"])


def pictures(captures: DataFrame) -> DataFrame:
    """The pictures of each post, in order (``pos`` of the post, ``entry`` of
    the picture): named by a record with ``url`` and ``pid``, or a bare URL,
    whose last path segment starts with the pid."""
    posts = flatten_cards(captures).where(F.col("mblog.id").isNotNull())
    p = posts.select("capture_id", "captured_at", F.col("mblog.id").alias("post_id"), "pos",
                     F.posexplode("mblog.pics").alias("entry", "_pic"))
    record = F.when(is_json_object(F.col("_pic")), F.from_json("_pic", "url STRING, pid STRING"))
    url = F.when(record.isNotNull(), record["url"]).otherwise(F.col("_pic"))
    pid = F.when(record.isNotNull(), record["pid"]).otherwise(
        F.substring_index(F.substring_index("_pic", "/", -1), ".", 1))
    name = F.concat(F.coalesce(pid, F.lit("")), F.lit("."), F.substring_index(url, ".", -1))
    return p.select("capture_id", "captured_at", "post_id", "pos", "entry", name.alias("file_name"),
                    url.alias("url")).where(F.col("url") != "")


def comment_items(captures: DataFrame) -> DataFrame:
    """Each comment of a comment page followed by its inline replies."""
    c = parsed(successful(captures, "wb", ["comment_page"]), COMMENT_PAGE)
    one = "array<struct<" + ",".join([
        "id:string", "rootid:string", "text:string", "created_at:string", "total_number:string",
        "like_count:string", "source:string",
        "user:struct<id:string,screen_name:string,gender:string,profile_url:string,profile_image_url:string>"]) + ">>"

    def with_replies(e: Column) -> Column:
        me = F.array(e.dropFields("comments")).cast(one)
        return F.concat(me, F.coalesce(e["comments"], F.array().cast(one)).cast(one))

    arr = F.flatten(F.transform(F.coalesce(F.col("p.data.data"), F.array()), with_replies))
    return explode_items(c, arr)


def comments(captures: DataFrame) -> DataFrame:
    it = F.col("it")
    ts = parse_offset_time(it["created_at"])
    out = comment_items(captures).select(
        "capture_id", it["id"].alias("comment_id"), F.col("parent_id").alias("note_id"),
        strip_inline_tags(it["text"]).alias("content"), F.unix_seconds(ts).alias("create_time"),
        china_offset_text(ts).alias("create_date_time"),
        it["like_count"].alias("comment_like_count"), it["total_number"].alias("sub_comment_count"),
        it["rootid"].alias("parent_comment_id"), location_from_source(it["source"]).alias("ip_location"),
        *user_cols(it["user"]), audit_ms().alias("last_modify_ts"))
    return out.where(F.col("comment_id").isNotNull()).dropDuplicates(["capture_id", "comment_id"])


def offset_times(captures: DataFrame) -> DataFrame:
    it = F.col("it")
    ts = parse_offset_time(it["created_at"])
    out = comment_items(captures).select(
        "capture_id", it["id"].alias("comment_id"), it["created_at"].alias("created_at"),
        F.unix_seconds(ts).alias("epoch"), china_offset_text(ts).alias("china_time"))
    return out.where(F.col("comment_id").isNotNull()).dropDuplicates(["capture_id", "comment_id"])


def creators(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "wb", ["creator_profile"]), PROFILE)
    u = F.col("p.data.userInfo")
    gender = (F.when(u["gender"] == "f", "Female").when(u["gender"].isin("m", "M"), "Male")
              .otherwise("Unknown"))
    out = c.where(u.isNotNull()).select(
        "capture_id", F.col("parent_id").alias("user_id"), u["screen_name"].alias("nickname"),
        gender.alias("gender"), u["avatar_hd"].alias("avatar"), u["description"].alias("desc"),
        location_from_source(u["source"]).alias("ip_location"),
        u["follow_count"].alias("follows"), u["followers_count"].alias("fans"),
        F.lit("").alias("tag_list"), audit_ms().alias("last_modify_ts"))
    return out.dropDuplicates(["capture_id"])


# ---- detail pages -----------------------------------------------------------

RENDER_DATA = r"(?s)\$render_data\s*=\s*(\[.*\])\s*\[0\]"
STATUS = f"ARRAY<STRUCT<status: STRUCT<{MBLOG}>>>"


def page_posts(pages: DataFrame) -> DataFrame:
    """Full posts from detail pages' embedded render data (``status``)."""
    p = pages.where((F.col("platform") == "wb") & (F.col("kind") == "detail_page")
                    & (F.col("status") == 200))
    data = F.from_json(F.regexp_extract(F.col("html"), RENDER_DATA, 1), STATUS)
    s = F.try_element_at(data, F.lit(1))["status"]
    return p.withColumn("s", s).where(F.col("s").isNotNull())


def page_state(pages: DataFrame) -> DataFrame:
    s = F.col("s")
    return page_posts(pages).select(
        "page_id", s["id"].alias("note_id"), strip_inline_tags(s["text"]).alias("content"),
        F.coalesce(s["isLongText"] == "true", F.lit(False)).alias("is_long_text"),
        s["created_at"].alias("created_at"), s["user"]["id"].alias("user_id"))
