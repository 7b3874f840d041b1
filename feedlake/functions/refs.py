"""User references (URLs or bare ids) to post and creator ids; URL query
strings to parameter maps. All built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.text import trim_ws

# Short-link hosts of dy: the production host and the one used in test data.
DY_SHORT_HOSTS = ["v.douyin.com", "v.dy.example"]
# Creator space host of bili, production and test data.
BILI_SPACE_HOSTS = ["space.bilibili.com", "space.bili.example"]
SEG = r"([^/?#]+)"


def _extract(col: Column, pattern: str, group: int = 1) -> Column:
    """Regex group, or null when there is no match."""
    v = F.regexp_extract(col, pattern, group)
    return F.when(col.rlike(pattern) & (v != ""), v)


def param(col: Column, name: str) -> Column:
    """First value of query parameter ``name`` (undecoded), or null."""
    return _extract(col, r"[?&]" + name + r"=([^&#]*)")


def last_segment(col: Column) -> Column:
    """Last path segment without query or fragment."""
    path = F.regexp_replace(F.regexp_replace(col, r"[?#].*$", ""), r"/+$", "")
    seg = F.substring_index(path, "/", -1)
    return F.when(seg != "", seg)


def is_url(col: Column) -> Column:
    return col.contains("://")


def is_dy_short(ref: Column) -> Column:
    host = F.lit(False)
    for h in DY_SHORT_HOSTS:
        host = host | ref.contains(h)
    plain = ref.startswith("http") & (F.length(ref) < 50) & ~ref.contains("video")
    return host | plain


def post_ref(platform: Column, raw: Column) -> Column:
    """Struct ``(post_id, ref_type, xsec_token, question_id)`` of a post
    reference; the first matching rule wins and no match gives nulls."""
    ref = trim_ws(raw)
    null = F.lit(None).cast("string")

    def res(pid, rtype, token=null, question=null):
        return F.struct(pid.alias("post_id"), F.lit(rtype).cast("string").alias("ref_type"),
                        token.alias("xsec_token"), question.alias("question_id"))

    none = res(null, None)
    # dy
    modal = param(ref, "modal_id")
    video = _extract(ref, r"/video/([0-9]+)")
    dy = (F.when(ref.rlike(r"^[0-9]+$"), res(ref, "normal"))
          .when(is_dy_short(ref), res(null, "short"))
          .when(modal.isNotNull(), res(modal, "modal"))
          .when(video.isNotNull(), res(video, "normal"))
          .otherwise(none))
    # xhs
    xseg = last_segment(ref)
    xhs = F.when(xseg.isNotNull(), res(xseg, "normal", param(ref, "xsec_token"))).otherwise(none)
    # bili
    bv = _extract(ref, r"/video/(BV[0-9A-Za-z]+)")
    bili = (F.when(ref.startswith("BV"), res(ref, "normal"))
            .when(bv.isNotNull(), res(bv, "normal")).otherwise(none))
    # ks
    ks_seg = _extract(ref, r"/short-video/" + SEG)
    ks = (F.when(~is_url(ref) & (ref != ""), res(ref, "normal"))
          .when(ks_seg.isNotNull(), res(ks_seg, "normal")).otherwise(none))
    # zhihu
    path = F.regexp_replace(F.regexp_replace(ref, r"[?#].*$", ""), r"/+$", "")
    segs = F.split(path, "/")
    zid = F.try_element_at(segs, F.lit(-1))
    third = F.try_element_at(segs, F.lit(-3))
    zh = (F.when(ref.contains("/answer/"), res(zid, "answer", null, third))
          .when(ref.contains("/p/"), res(zid, "article"))
          .when(ref.contains("/zvideo/"), res(zid, "zvideo"))
          .otherwise(none))
    return (F.when(platform == "dy", dy).when(platform == "xhs", xhs).when(platform == "bili", bili)
            .when(platform == "ks", ks).when(platform == "zhihu", zh).otherwise(none))


def creator_ref(platform: Column, raw: Column) -> Column:
    """Creator id of a creator reference, or null."""
    ref = trim_ws(raw)
    url = is_url(ref)
    space = F.lit(None).cast("string")
    for h in BILI_SPACE_HOSTS:
        space = F.coalesce(space, _extract(ref, h.replace(".", r"\.") + r"/([0-9]+)"))
    dy = F.when(ref.startswith("MS4wLjABAAAA") | ~url, ref).otherwise(_extract(ref, r"/user/" + SEG))
    xhs = F.when(ref.rlike(r"^[0-9a-f]{24}$"), ref).otherwise(_extract(ref, r"/user/profile/" + SEG))
    bili = F.when(ref.rlike(r"^[0-9]+$"), ref).otherwise(space)
    ks = F.when(~url, ref).otherwise(_extract(ref, r"/profile/" + SEG))
    zh = last_segment(ref)
    out = (F.when(platform == "dy", dy).when(platform == "xhs", xhs).when(platform == "bili", bili)
           .when(platform == "ks", ks).when(platform == "zhihu", zh))
    return F.when(out != "", out)


def _decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), c)


def query_params(raw: Column) -> Column:
    """Decoded parameter map of a URL's query string: parts without ``=`` or
    with an empty value are dropped; the last value of a key wins."""
    ref = trim_ws(raw)
    query = F.regexp_extract(ref, r"\?([^#]*)", 1)
    pairs = F.transform(F.split(query, "&"), lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("k"),
        F.when(p.contains("="), F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)).alias("v")))
    kept = F.filter(pairs, lambda e: e["v"].isNotNull() & (e["v"] != ""))
    kv = F.transform(kept, lambda e: F.struct(_decode(e["k"]).alias("k"), _decode(e["v"]).alias("v")))
    last = F.filter(kv, lambda e, i: ~F.exists(F.slice(kv, i + 2, F.greatest(F.size(kv), F.lit(1))),
                                             lambda o: o["k"] == e["k"]))
    return F.map_from_entries(last)
