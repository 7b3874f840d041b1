"""Search pages to post hits, for every platform.

Each platform's page is parsed with its own schema into an array of hit ids
in page order; the arrays are exploded with their position, so one pass over
the search captures yields every hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators import bili, dy, wb, xhs
from feedlake.sources.captures import successful

ZHIHU_SEARCH = "data ARRAY<STRUCT<type: STRING, object: STRUCT<id: STRING>>>"
KS_SEARCH = "data STRUCT<visionSearchPhoto: STRUCT<result: STRING, feeds: ARRAY<STRUCT<photo: STRUCT<id: STRING>>>>>"
DY_SEARCH = ("data ARRAY<STRUCT<aweme_info: STRUCT<aweme_id: STRING>, "
             "aweme_mix_info: STRUCT<mix_items: ARRAY<STRUCT<aweme_id: STRING>>>>>")


def hit_ids(platform: Column, kind_is_search: Column, body: Column) -> Column:
    """Array of hit ids in page order for a successful search page."""
    xhs_hits = F.transform(
        F.filter(F.coalesce(F.from_json(body, xhs.SEARCH_PAGE)["data"]["items"], F.array()),
                 lambda i: i["model_type"] == "note"), lambda i: i["id"])
    dy_hits = F.transform(dy.search_hits_of(F.from_json(body, DY_SEARCH)), lambda h: h["aweme_id"])
    ks_page = F.from_json(body, KS_SEARCH)["data"]["visionSearchPhoto"]
    ks_hits = F.when(ks_page["result"] == "1",
                     F.transform(F.coalesce(ks_page["feeds"], F.array()), lambda f: f["photo"]["id"]))
    bili_hits = F.transform(F.coalesce(F.from_json(body, bili.SEARCH_PAGE)["data"]["result"], F.array()),
                            lambda r: r["aid"])
    zh = F.coalesce(F.from_json(body, ZHIHU_SEARCH)["data"], F.array())
    zhihu_hits = F.transform(F.filter(zh, lambda i: i["type"].isin("search_result", "zvideo")
                                      & i["object"].isNotNull()), lambda i: i["object"]["id"])
    return (F.when(platform == "xhs", xhs_hits).when(platform == "dy", dy_hits)
            .when(platform == "ks", ks_hits).when(platform == "bili", bili_hits)
            .when(platform == "zhihu", zhihu_hits))


def search_hits(captures: DataFrame) -> DataFrame:
    """Real hits of every successful search page: ``capture_id``, ``pos``
    (from 0), ``platform``, ``run_id``, ``source_keyword``, ``page_no``,
    ``post_id``; redelivered captures count once."""
    pages = successful(captures, kinds=["search_page"]).where(F.col("platform") != "wb")
    ids = hit_ids(F.col("platform"), F.lit(True), F.col("body"))
    other = pages.select("capture_id", "platform", "run_id", "source_keyword", "page_no",
                         F.posexplode(ids).alias("pos", "post_id"))
    cards = wb.flatten_cards(captures).where(F.col("kind") == "search_page").select(
        "capture_id", "platform", "run_id", "source_keyword", "page_no", "pos",
        F.col("mblog.id").alias("post_id"))
    hits = other.unionByName(cards).withColumn("pos", F.col("pos").cast("int"))
    return hits.dropDuplicates(["capture_id", "pos"])
