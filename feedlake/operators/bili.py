"""bili payloads to video, uploader, comment and feed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.common import latest_per_key
from feedlake.sources.captures import audit_ms, explode_items, parsed, successful

CARD = """mid STRING, name STRING, sex STRING, sign STRING, face STRING, fans STRING,
 level_info STRUCT<current_level: STRING>, official_verify STRUCT<type: STRING>"""
VIEW = """aid STRING, bvid STRING, title STRING, `desc` STRING, pubdate STRING, pic STRING,
 owner STRUCT<mid: STRING, name: STRING, face: STRING>,
 stat STRUCT<like: STRING, dislike: STRING, view: STRING, favorite: STRING, share: STRING,
   coin: STRING, danmaku: STRING, reply: STRING>"""
DETAIL = f"""data STRUCT<View: STRUCT<{VIEW}>,
 Card: STRUCT<like_num: STRING, card: STRUCT<{CARD}>>>"""
PROFILE = f"data STRUCT<like_num: STRING, card: STRUCT<{CARD}>>"

REPLY = """rpid STRING, oid STRING, parent STRING, ctime STRING, like STRING, rcount STRING,
 content STRUCT<message: STRING>,
 member STRUCT<mid: STRING, uname: STRING, sex: STRING, sign: STRING, avatar: STRING>"""
COMMENT_PAGE = f"data STRUCT<replies: ARRAY<STRUCT<{REPLY}>>, cursor: STRING>"

DYNAMIC = """id_str STRING, type STRING, modules STRUCT<
 module_dynamic: STRUCT<`desc`: STRUCT<text: STRING>>,
 module_author: STRUCT<pub_ts: STRING>,
 module_stat: STRUCT<comment: STRUCT<count: STRING>, forward: STRUCT<count: STRING>,
   like: STRUCT<count: STRING>>>"""
DYNAMIC_PAGE = f"data STRUCT<items: ARRAY<STRUCT<{DYNAMIC}>>>"

PLAY_URL = "data STRUCT<durl: ARRAY<STRUCT<size: STRING, url: STRING>>>"
USER_LIST = "data STRUCT<list: ARRAY<STRUCT<mid: STRING, uname: STRING, sign: STRING, face: STRING>>>"
SEARCH_PAGE = "data STRUCT<result: ARRAY<STRUCT<aid: STRING, bvid: STRING, pubdate: STRING>>>"

VIDEO_URL = "https://www.bilibili.com/video/av"


def video_details(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "bili", ["video_detail"]), DETAIL)
    return c.withColumn("v", F.col("p.data.View")).where(F.col("v").isNotNull())


def videos(captures: DataFrame) -> DataFrame:
    v = F.col("v")
    st = v["stat"]
    out = video_details(captures).select(
        "capture_id", v["aid"].alias("video_id"),
        F.concat(F.lit(VIDEO_URL), v["aid"]).alias("video_url"),
        v["owner"]["mid"].alias("user_id"), v["owner"]["name"].alias("nickname"),
        v["owner"]["face"].alias("avatar"), st["like"].try_cast("bigint").alias("liked_count"),
        F.lit("video").alias("video_type"),
        F.substring(v["title"], 1, 500).alias("title"), F.substring(v["desc"], 1, 500).alias("desc"),
        v["pubdate"].try_cast("bigint").alias("create_time"),
        st["dislike"].alias("disliked_count"), st["view"].alias("video_play_count"),
        st["favorite"].alias("video_favorite_count"), st["share"].alias("video_share_count"),
        st["coin"].alias("video_coin_count"), st["danmaku"].alias("video_danmaku"),
        st["reply"].alias("video_comment"), v["pic"].alias("video_cover_url"),
        "source_keyword", audit_ms().alias("last_modify_ts"))
    return out.dropDuplicates(["capture_id"])


def creators(captures: DataFrame) -> DataFrame:
    """Uploader cards from video details and creator profiles."""
    c = successful(captures, "bili", ["video_detail", "creator_profile"])
    detail = F.from_json(F.col("body"), DETAIL)["data"]["Card"]
    profile = F.from_json(F.col("body"), PROFILE)["data"]
    is_detail = F.col("kind") == "video_detail"
    card = F.when(is_detail, detail["card"]).otherwise(profile["card"])
    likes = F.when(is_detail, detail["like_num"]).otherwise(profile["like_num"])
    c = c.withColumn("c", card).withColumn("l", likes).where(F.col("c").isNotNull())
    cc = F.col("c")
    out = c.select(
        "capture_id", cc["mid"].alias("user_id"), cc["name"].alias("nickname"), cc["sex"].alias("sex"),
        cc["sign"].alias("sign"), cc["face"].alias("avatar"),
        cc["fans"].try_cast("bigint").alias("total_fans"), F.col("l").try_cast("bigint").alias("total_liked"),
        cc["level_info"]["current_level"].try_cast("int").alias("user_rank"),
        cc["official_verify"]["type"].try_cast("int").alias("is_official"),
        audit_ms().alias("last_modify_ts"))
    return out.dropDuplicates(["capture_id"])


def comments(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "bili", ["comment_page", "reply_page"]), COMMENT_PAGE)
    it = F.col("it")
    out = explode_items(c, F.col("p.data.replies")).select(
        "capture_id", it["rpid"].alias("comment_id"), it["oid"].alias("video_id"),
        F.coalesce(it["parent"], F.lit("0")).alias("parent_comment_id"),
        it["content"]["message"].alias("content"),
        it["ctime"].try_cast("bigint").alias("create_time"),
        it["rcount"].alias("sub_comment_count"), it["like"].alias("like_count"),
        it["member"]["mid"].alias("user_id"), it["member"]["uname"].alias("nickname"),
        it["member"]["sex"].alias("sex"), it["member"]["sign"].alias("sign"),
        it["member"]["avatar"].alias("avatar"), audit_ms().alias("last_modify_ts"))
    return out.where(F.col("comment_id").isNotNull()).dropDuplicates(["capture_id", "comment_id"])


def latest_profiles(captures: DataFrame) -> DataFrame:
    """Per creator (``parent_id``): name, sign and face of the profile
    capture with the largest capture_id."""
    c = parsed(successful(captures, "bili", ["creator_profile"]), PROFILE)
    prof = c.select(F.col("parent_id").alias("creator_id"), "capture_id",
                    F.col("p.data.card.name").alias("name"), F.col("p.data.card.sign").alias("sign"),
                    F.col("p.data.card.face").alias("face"))
    return latest_per_key(prof, ["creator_id"], ["capture_id"])


def dynamics(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "bili", ["dynamic_page"]), DYNAMIC_PAGE)
    it = F.col("it")
    m = it["modules"]
    items = explode_items(c, F.col("p.data.items")).select(
        "capture_id", it["id_str"].alias("dynamic_id"), F.col("parent_id").alias("user_id"),
        m["module_dynamic"]["desc"]["text"].alias("text"),
        F.substring_index(it["type"], "_", -1).alias("type"),
        m["module_author"]["pub_ts"].try_cast("bigint").alias("pub_ts"),
        m["module_stat"]["comment"]["count"].try_cast("bigint").alias("total_comments"),
        m["module_stat"]["forward"]["count"].try_cast("bigint").alias("total_forwards"),
        m["module_stat"]["like"]["count"].try_cast("bigint").alias("total_liked"),
        audit_ms().alias("last_modify_ts")).dropDuplicates(["capture_id", "dynamic_id"])
    names = latest_profiles(captures).select(F.col("creator_id").alias("user_id"),
                                             F.col("name").alias("user_name"))
    out = items.join(names, "user_id", "left")
    return out.select("capture_id", "dynamic_id", "user_id", "user_name", "text", "type", "pub_ts",
                      "total_comments", "total_forwards", "total_liked", "last_modify_ts")


def best_rendition(captures: DataFrame) -> DataFrame:
    """Largest ``durl`` entry per play-URL capture; first listed wins ties."""
    c = parsed(successful(captures, "bili", ["play_url"]), PLAY_URL)
    d = F.coalesce(F.col("p.data.durl"), F.array())
    ranked = F.transform(d, lambda e, i: F.struct(e["size"].try_cast("bigint").alias("size"),
                                                  (-i).alias("neg_pos"), e["url"].alias("url")))
    best = F.array_max(ranked)
    out = c.where(F.size(d) > 0).select(
        "capture_id", F.col("parent_id").alias("post_id"), best["url"].alias("url"),
        best["size"].alias("size"))
    return out.dropDuplicates(["capture_id"])


def list_entries(captures: DataFrame, kinds=("fans_page", "followings_page")) -> DataFrame:
    """Users listed on fans and followings pages with their position."""
    c = parsed(successful(captures, "bili", list(kinds)), USER_LIST)
    return explode_items(c, F.col("p.data.list"))


def cap_per_parent(captures: DataFrame, n: int = 100) -> DataFrame:
    """First n listed users per (kind, creator) by page, capture, position."""
    e = list_entries(captures).select(
        "kind", F.col("parent_id").alias("creator_id"), "page_no", "capture_id", "pos",
        F.col("it.mid").alias("user_id")).dropDuplicates(["capture_id", "pos"])
    w = Window.partitionBy("kind", "creator_id").orderBy("page_no", "capture_id", "pos")
    return (e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("kind", "creator_id", F.col("rank").cast("int"), "user_id"))


def follow_edges(captures: DataFrame) -> DataFrame:
    """One edge per (up, fan) with name, bio and avatar on both ends; the
    last occurrence by capture and position supplies the values."""
    e = list_entries(captures).select(
        "kind", F.col("parent_id").alias("creator_id"), "capture_id", "pos",
        F.col("it.mid").alias("mid"), F.col("it.uname").alias("uname"),
        F.col("it.sign").alias("sign"), F.col("it.face").alias("face"))
    prof = latest_profiles(captures).select("creator_id", F.col("name").alias("c_name"),
                                            F.col("sign").alias("c_sign"), F.col("face").alias("c_face"))
    fans = F.col("kind") == "fans_page"

    def pick(listed: str, creator: str) -> Column:
        return F.when(fans, F.col(creator)).otherwise(F.col(listed))

    def other(listed: str, creator: str) -> Column:
        return F.when(fans, F.col(listed)).otherwise(F.col(creator))

    edges = e.join(prof, "creator_id", "left").select(
        pick("mid", "creator_id").alias("up_id"), other("mid", "creator_id").alias("fan_id"),
        pick("uname", "c_name").alias("up_name"), other("uname", "c_name").alias("fan_name"),
        pick("sign", "c_sign").alias("up_sign"), other("sign", "c_sign").alias("fan_sign"),
        pick("face", "c_face").alias("up_avatar"), other("face", "c_face").alias("fan_avatar"),
        "capture_id", "pos")
    edges = edges.where(F.col("up_id").isNotNull() & F.col("fan_id").isNotNull())
    return latest_per_key(edges, ["up_id", "fan_id"], ["capture_id", "pos"]).drop("capture_id", "pos")


def upsert_edges(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """The stored follow edges with ``edges`` added or brought up to date. A
    name, bio or avatar that a new edge lacks stays as stored."""
    key = ["up_id", "fan_id"]
    values = [c for c in edges.columns if c not in key]
    new = edges.select(*key, *[F.col(c).alias(f"new_{c}") for c in values])
    return stored.join(new, key, "full").select(*key, *[F.coalesce(f"new_{c}", c).alias(c) for c in values])


def search_items(captures: DataFrame) -> DataFrame:
    c = parsed(successful(captures, "bili", ["search_page"]), SEARCH_PAGE)
    return c.withColumn("hits", F.coalesce(F.col("p.data.result"), F.array()))
