"""Selecting posts the way the three crawl modes do, over captured data:
new hits, page windows, daily quotas, creator feeds, referenced details,
short links, hydrated hits and long-text expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.refs import is_dy_short, post_ref
from feedlake.functions.text import strip_inline_tags, trim_ws
from feedlake.functions.values import CHINA_TZ, compact_count, first_digits
from feedlake.operators import bili, wb, xhs
from feedlake.operators.common import earliest_per_key, latest_per_key, ordinal
from feedlake.operators.matching import containing
from feedlake.sources.captures import explode_items, successful

#: Posts of one day are numbered together when posts are ranked by time.
RANK_CHUNK_MS = 86_400_000

PAGE_SIZE = {"xhs": 20, "ks": 20, "bili": 20, "zhihu": 20, "dy": 10, "wb": 10}


def new_records(hits: DataFrame, history: DataFrame, key: str = "post_id") -> DataFrame:
    """Keys of ``hits`` (ordered by capture_id, pos) seen neither in
    ``history`` nor earlier in the batch; keys compare trimmed, and null or
    empty keys are dropped."""
    h = hits.withColumn("_k", trim_ws(F.col(key))).where(F.col("_k").isNotNull() & (F.col("_k") != ""))
    first = earliest_per_key(h.select("_k", "capture_id", "pos"), ["_k"], ["capture_id", "pos"])
    seen = history.select(trim_ws(F.col(key)).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return first.join(seen, "_k", "left_anti")


def append_history(found: DataFrame, history: str, key: str = "post_id") -> None:
    """Add the keys of ``found``, a result of ``new_records``, to the Parquet
    table at the path ``history``, so that a later run skips them."""
    found.select(F.col("_k").alias(key)).write.mode("append").parquet(history)


def page_range(hits: DataFrame, captured: DataFrame, start: int = 1, max_items: int = 100) -> DataFrame:
    """Hits on the page window a crawl from page ``start`` aiming at
    ``max_items`` would fetch. Of the successful captures of a page
    (``captured``) only the first counts, also when it shows no hits."""
    size = F.create_map(*[x for p, z in PAGE_SIZE.items() for x in (F.lit(p), F.lit(z))])[F.col("platform")]
    pages = F.floor(F.greatest(F.lit(max_items), size) / size)
    first = captured.groupBy("platform", "run_id", "source_keyword", "page_no").agg(F.min("capture_id").alias("capture_id"))
    h = hits.join(first.select("capture_id"), "capture_id", "left_semi")
    return (h.where((F.col("page_no") >= start) & (F.col("page_no") <= start + pages - 1))
            .select("platform", "run_id", "source_keyword", "page_no", "pos", "post_id"))


def daily_quota(captures: DataFrame, start: str, end: str, per_day: int = 5, total: int = 100,
                tz: str = CHINA_TZ) -> DataFrame:
    """Per keyword, take up to ``per_day`` bili hits per day, days in
    ascending order, until ``total`` is reached."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    c = bili.search_items(captures)
    items = explode_items(c, F.col("hits")).select(
        "source_keyword", F.col("it.aid").alias("post_id"), "capture_id", "pos",
        F.col("it.pubdate").try_cast("bigint").alias("pubdate"))
    first = earliest_per_key(items, ["source_keyword", "post_id"], ["capture_id", "pos"])
    first = first.withColumn("day", F.to_date(F.from_utc_timestamp(F.timestamp_seconds("pubdate"), tz)))
    first = first.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    in_day = Window.partitionBy("source_keyword", "day").orderBy("capture_id", "pos")
    capped = first.withColumn("_d", F.row_number().over(in_day)).where(F.col("_d") <= per_day)
    # At most per_day rows per (keyword, day) remain, so this window is small.
    overall = Window.partitionBy("source_keyword").orderBy("day", "capture_id", "pos")
    return (capped.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= total)
            .select("source_keyword", F.col("rank").cast("int"), "post_id", "day"))


FEEDS = """data STRUCT<notes: ARRAY<STRUCT<note_id: STRING>>, list: STRUCT<vlist: ARRAY<STRUCT<aid: STRING>>>,
 visionProfilePhotoList: STRUCT<feeds: ARRAY<STRUCT<photo: STRUCT<id: STRING>>>>>,
 aweme_list ARRAY<STRUCT<aweme_id: STRING>>"""
ZHIHU_FEED = "data ARRAY<STRUCT<id: STRING>>"


def feed_posts(captures: DataFrame) -> DataFrame:
    """Post ids of successful creator-feed captures with their position."""
    c = successful(captures, kinds=["creator_feed"])
    p = F.from_json(F.col("body"), FEEDS)
    ids = (F.when(F.col("platform") == "xhs", F.transform(p["data"]["notes"], lambda n: n["note_id"]))
           .when(F.col("platform") == "dy", F.transform(p["aweme_list"], lambda a: a["aweme_id"]))
           .when(F.col("platform") == "ks", F.transform(p["data"]["visionProfilePhotoList"]["feeds"],
                                                         lambda f: f["photo"]["id"]))
           .when(F.col("platform") == "bili", F.transform(p["data"]["list"]["vlist"], lambda v: v["aid"]))
           .when(F.col("platform") == "zhihu", F.transform(F.from_json(F.col("body"), ZHIHU_FEED)["data"],
                                                            lambda d: d["id"])))
    other = c.where(F.col("platform") != "wb").select(
        "platform", F.col("parent_id").alias("creator_id"), "page_no", "capture_id",
        F.posexplode(ids).alias("pos", "post_id"))
    cards = wb.flatten_cards(captures).where(F.col("kind") == "creator_feed").select(
        "platform", F.col("parent_id").alias("creator_id"), "page_no", "capture_id", "pos",
        F.col("mblog.id").alias("post_id"))
    return other.unionByName(cards).where(F.col("post_id").isNotNull())


def owner_feed(captures: DataFrame, xhs_cap: int = 100) -> DataFrame:
    """Every post of each listed creator's feed at its first occurrence
    (page, capture, position); only xhs feeds are capped."""
    posts = feed_posts(captures)
    first = earliest_per_key(posts, ["platform", "creator_id", "post_id"], ["page_no", "capture_id", "pos"])
    ranked = ordinal(first, ["page_no", "capture_id", "pos"], ["page_no", "capture_id"], "rank",
                     partition=["platform", "creator_id"])
    return (ranked.where((F.col("platform") != "xhs") | (F.col("rank") <= xhs_cap))
            .select("platform", "creator_id", "post_id", F.col("rank").cast("int")))


# ---- details named by references ------------------------------------------

DETAIL_IDS = """aweme_detail STRUCT<aweme_id: STRING>,
 data STRUCT<visionVideoDetail: STRUCT<photo: STRUCT<id: STRING>>,
   View: STRUCT<aid: STRING, bvid: STRING>>"""


def detail_ids(captures: DataFrame) -> DataFrame:
    """``(platform, post_id, match_id, capture_id)`` of successful dy/ks
    detail and bili video-detail captures; bili matches on its BV id."""
    c = successful(captures, ["dy", "ks", "bili"], ["detail", "video_detail"])
    p = F.from_json(F.col("body"), DETAIL_IDS)
    pid = (F.when(F.col("platform") == "dy", p["aweme_detail"]["aweme_id"])
           .when(F.col("platform") == "ks", p["data"]["visionVideoDetail"]["photo"]["id"])
           .otherwise(p["data"]["View"]["aid"]))
    match = F.when(F.col("platform") == "bili", p["data"]["View"]["bvid"]).otherwise(pid)
    ok_kind = (((F.col("platform") == "bili") & (F.col("kind") == "video_detail"))
               | ((F.col("platform") != "bili") & (F.col("kind") == "detail")))
    return (c.where(ok_kind).select("platform", pid.alias("post_id"), match.alias("match_id"), "capture_id")
            .where(F.col("post_id").isNotNull()))


def parsed_refs(refs: DataFrame, entity: str = "post") -> DataFrame:
    r = refs.where(F.col("entity") == entity)
    return r.withColumn("r", post_ref(F.col("platform"), F.col("ref")))


def select_posts(refs: DataFrame, captures: DataFrame) -> DataFrame:
    """Referenced posts that have a captured detail: the latest detail
    capture and the number of references naming the post."""
    r = (parsed_refs(refs).where(F.col("platform").isin("dy", "ks", "bili"))
         .select("platform", F.col("r.post_id").alias("match_id"), "ref_id")
         .where(F.col("match_id").isNotNull()))
    d = detail_ids(captures)
    joined = d.join(r, ["platform", "match_id"])
    return joined.groupBy("platform", "post_id").agg(
        F.max("capture_id").alias("detail_capture_id"), F.count_distinct("ref_id").alias("refs"))


REDIRECT_STATUS = [301, 302, 303, 307, 308]


def resolve_short_links(refs: DataFrame, short_links: DataFrame) -> DataFrame:
    """dy short-link references resolved through captured redirects."""
    r = (refs.where((F.col("platform") == "dy") & (F.col("entity") == "post"))
         .withColumn("short_url", trim_ws(F.col("ref"))).where(is_dy_short(F.col("short_url"))))
    redirects = short_links.where(F.col("status").isin(*REDIRECT_STATUS) & F.col("location").isNotNull())
    latest = latest_per_key(redirects.select("short_url", "captured_at", "location"),
                            ["short_url"], ["captured_at"])
    pid = F.regexp_extract(F.col("location"), r"/video/([0-9]+)", 1)
    return (r.join(latest, "short_url").withColumn("post_id", pid).where(F.col("post_id") != "")
            .select("ref_id", "short_url", "post_id"))


def detailed_hits(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """xhs search hits with their detail ``d``: API detail first, page
    detail as fallback; hits with neither are dropped."""
    hits = explode_items(xhs.search_items(captures), F.col("hits")).select(
        "capture_id", "pos", F.col("it.id").alias("note_id"), "source_keyword",
        F.col("it.xsec_token").alias("xsec_token")).dropDuplicates(["capture_id", "pos"])

    def detail(source: str, likes: Column, prefix: str = "") -> Column:
        fields = [F.col(prefix + c).alias(c) for c in ("title", "type")]
        return F.struct(F.lit(source).alias("source"), *fields, F.col(prefix + "time").try_cast("bigint").alias("time"),
                        likes.alias("liked_count"))

    api = xhs.note_cards(captures).select(F.col("parent_id").alias("note_id"), "capture_id",
                                          detail("api", F.col("n.interact_info.liked_count"), "n.").alias("_api"))
    page = xhs.page_notes(pages)[0].select("note_id", "page_id", detail("page", F.col("liked_count")).alias("_page"))
    api = latest_per_key(api.withColumnRenamed("capture_id", "_order"), ["note_id"], ["_order"]).drop("_order")
    page = latest_per_key(page, ["note_id"], ["page_id"]).drop("page_id")
    return (hits.join(api, "note_id", "left").join(page, "note_id", "left")
            .withColumn("d", F.coalesce("_api", "_page")).where(F.col("d").isNotNull()).drop("_api", "_page"))


def hydrate_hits(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """xhs search hits with where their detail comes from, and its title."""
    return detailed_hits(captures, pages).select(
        "capture_id", "pos", "note_id", "source_keyword", "xsec_token", F.col("d.source").alias("detail_source"), "d.title")


def search_rankings(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """The xhs posts found for each keyword, ranked within their type by
    time (newest first) and by likes (most first)."""
    found = detailed_hits(captures, pages).where(F.col("source_keyword").isNotNull())
    # All hits of a post carry the same detail.
    posts = found.groupBy("source_keyword", "note_id").agg(F.any_value("d").alias("d")).select(
        "source_keyword", "note_id", "d.type", "d.time", compact_count(F.col("d.liked_count"), 0).alias("likes"))
    newest = F.coalesce(-F.floor(F.col("time") / RANK_CHUNK_MS), F.lit(2 ** 62))
    by_time = ordinal(posts, [F.col("time").desc_nulls_last(), F.col("note_id")], [newest], "latest_rank",
                      partition=["source_keyword", "type"])
    # Equal like counts share a chunk, and a keyword has few posts per count.
    ranked = ordinal(by_time, [F.desc("likes"), F.col("note_id")], [-F.col("likes")], "popular_rank",
                     partition=["source_keyword", "type"])
    return ranked.select("source_keyword", "note_id", "type", "time", "likes", F.col("latest_rank").cast("int"),
                         F.col("popular_rank").cast("int"))


def expand_long_text(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Feed posts marked long are replaced by their full page version."""
    feed = wb.flatten_cards(captures).select(
        "capture_id", F.col("mblog.id").alias("note_id"), F.col("mblog.isLongText").alias("long"),
        F.col("mblog.text").alias("text")).where(F.col("note_id").isNotNull())
    feed = feed.dropDuplicates(["capture_id", "note_id"])
    full = wb.page_posts(pages).select(F.col("s.id").alias("note_id"), "page_id",
                                       F.col("s.text").alias("full_text"))
    full = latest_per_key(full, ["note_id"], ["page_id"]).select("note_id", "full_text",
                                                                 F.lit(True).alias("_full"))
    j = feed.join(full, "note_id", "left")
    expanded = F.coalesce((F.col("long") == "true") & F.col("_full"), F.lit(False))
    text = F.when(expanded, F.col("full_text")).otherwise(F.col("text"))
    return j.select("capture_id", "note_id", expanded.alias("expanded"),
                    strip_inline_tags(text).alias("content"))


def keyword_search(posts: DataFrame, n: int = 20, order: str = "likes", platforms: list[str] | None = None) -> DataFrame:
    """Posts per stored search keyword by case-insensitive substring match
    on title or desc, ranked by ``likes`` or by ``time``, the newest first.
    With ``platforms``, only their posts are searched."""
    kws = posts.where(F.col("source_keyword").isNotNull()).select(
        F.col("source_keyword").alias("keyword")).distinct().withColumn("word", F.lower("keyword"))
    if platforms is not None:
        posts = posts.where(F.col("platform").isin(platforms))
    key = ["platform", "post_id"]
    kept = ["title", "desc", "liked_count", "last_modify_ts", *(["create_time"] if order == "time" else [])]
    latest = latest_per_key(posts.select(*key, *kept), key, ["last_modify_ts"])
    texts = latest.select(*key, F.posexplode(F.array(F.lower("title"), F.lower("desc"))).alias("_part", "_text"))
    found = containing(texts, [*key, "_part"], "_text", kws.select("word").distinct()).select(*key, "word").distinct()
    rows = found.join(kws, "word").join(latest.withColumn("likes", first_digits(F.col("liked_count"))), key)
    first = F.desc("likes") if order == "likes" else F.desc_nulls_last("create_time")
    w = Window.partitionBy("keyword").orderBy(first, *key)
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("keyword", F.col("rank").cast("int"), "platform", "post_id", "likes"))
