"""Plain-Python statements of job results, row by row, for comparison with
the Spark jobs on the test tables (small enough to hold in memory)."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pyarrow.parquet as pq

CN = dt.timezone(dt.timedelta(hours=8))


def table(folder: str, name: str) -> list[dict]:
    """Rows as dicts of plain Python values (nullable integers stay ints)."""
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def loads(text):
    if not isinstance(text, str):
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def txt(v):
    """A JSON value as text: strings as they are, numbers in decimal,
    objects and arrays as compact JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return str(v)


def num(v):
    try:
        return int(str(v))
    except (TypeError, ValueError):
        return None


def ms(ts) -> int:
    return int(pd.Timestamp(ts).timestamp() * 1000)


def get(d, *path):
    for p in path:
        if isinstance(d, dict):
            d = d.get(p)
        elif isinstance(d, list) and isinstance(p, int):
            d = d[p] if -len(d) <= p < len(d) else None
        else:
            return None
    return d


def platform_ok(platform: str, d: dict) -> bool:
    if platform == "xhs":
        return d.get("success") is True
    if platform == "bili":
        return d.get("code") == 0
    if platform == "wb":
        return d.get("ok") == 1
    if platform == "ks":
        return d.get("errors") is None
    if platform == "zhihu":
        return "error" not in d
    return True


def captures(folder: str) -> list[dict]:
    """Distinct captures (redelivered copies once)."""
    seen, out = set(), []
    for r in table(folder, "captures"):
        if r["capture_id"] in seen:
            continue
        seen.add(r["capture_id"])
        out.append(r)
    return out


def successful(folder: str, platform=None, kinds=None) -> list[tuple[dict, dict]]:
    out = []
    for r in captures(folder):
        if platform and r["platform"] not in (platform if isinstance(platform, (list, tuple)) else [platform]):
            continue
        if kinds and r["kind"] not in kinds:
            continue
        if r["status"] != 200:
            continue
        d = loads(r["body"])
        if d is None or not platform_ok(r["platform"], d):
            continue
        out.append((r, d))
    return out


def unwrap_responses(folder):
    rows = []
    for r in captures(folder):
        d = loads(r["body"])
        if r["platform"] == "zhihu" and r["status"] == 404:
            reason = None
        elif r["status"] != 200:
            reason = "status"
        elif d is None:
            reason = "not_json"
        elif not platform_ok(r["platform"], d):
            reason = "platform"
        else:
            reason = None
        rows.append((r["capture_id"], r["platform"], r["kind"], reason is None, reason))
    return rows


def _as_list(v):
    return v if isinstance(v, list) else []


def wb_cards(d, search: bool):
    out = []
    for card in _as_list(get(d, "data", "cards")):
        if not isinstance(card, dict):
            continue
        if card.get("card_type") == 9:
            out.append((False, card.get("mblog")))
        if search and isinstance(card.get("card_group"), list):
            for g in card["card_group"]:
                if isinstance(g, dict) and g.get("card_type") == 9:
                    out.append((True, g.get("mblog")))
    return out


def search_hit_ids(platform, d):
    if platform == "xhs":
        return [i.get("id") for i in _as_list(get(d, "data", "items")) if isinstance(i, dict)
                and i.get("model_type") == "note"]
    if platform == "dy":
        out = []
        for i in _as_list(d.get("data")):
            if not isinstance(i, dict):
                continue
            h = i.get("aweme_info") or (get(i, "aweme_mix_info", "mix_items") or [None])[0]
            if h is not None:
                out.append(h.get("aweme_id"))
        return out
    if platform == "ks":
        p = get(d, "data", "visionSearchPhoto") or {}
        if p.get("result") != 1:
            return []
        return [get(f, "photo", "id") for f in _as_list(p.get("feeds"))]
    if platform == "bili":
        return [r.get("aid") for r in _as_list(get(d, "data", "result"))]
    if platform == "wb":
        return [get(m, "id") for _, m in wb_cards(d, True)]
    if platform == "zhihu":
        return [get(i, "object", "id") for i in _as_list(d.get("data")) if isinstance(i, dict)
                and i.get("type") in ("search_result", "zvideo") and i.get("object") is not None]
    return []


def search_hits(folder):
    rows = []
    for r, d in successful(folder, kinds=["search_page"]):
        for pos, pid in enumerate(search_hit_ids(r["platform"], d)):
            rows.append((r["capture_id"], pos, r["platform"], r["source_keyword"], r["page_no"], txt(pid)))
    return rows


def wb_flatten_cards(folder):
    rows = []
    for r, d in successful(folder, "wb", ["search_page", "creator_feed"]):
        for pos, (nested, m) in enumerate(wb_cards(d, r["kind"] == "search_page")):
            rows.append((r["capture_id"], pos, r["kind"], nested, txt(get(m, "id"))))
    return rows


def dy_posts(folder):
    rows = {}
    for r, d in successful(folder, "dy", ["detail", "search_page", "creator_feed"]):
        if r["kind"] == "detail":
            items = [d.get("aweme_detail")]
        elif r["kind"] == "search_page":
            items = []
            for i in _as_list(d.get("data")):
                if isinstance(i, dict):
                    items.append(i.get("aweme_info") or (get(i, "aweme_mix_info", "mix_items") or [None])[0])
        else:
            items = _as_list(d.get("aweme_list"))
        for a in items:
            if not isinstance(a, dict) or a.get("aweme_id") is None:
                continue
            s = a.get("statistics") or {}
            rows[(r["capture_id"], txt(a["aweme_id"]))] = (
                r["capture_id"], txt(a["aweme_id"]), txt(a.get("desc")), txt(a.get("desc")),
                num(a.get("create_time")), txt(get(a, "author", "uid")), txt(get(a, "author", "nickname")),
                txt(s.get("digg_count")), txt(s.get("collect_count")), txt(s.get("comment_count")),
                txt(s.get("share_count")), txt(a.get("ip_label")), r["source_keyword"])
    return list(rows.values())


def dy_comments(folder):
    rows = {}
    for r, d in successful(folder, "dy", ["comment_page", "reply_page"]):
        for c in _as_list(d.get("comments")):
            if not isinstance(c, dict) or txt(c.get("aweme_id")) != r["parent_id"] or c.get("cid") is None:
                continue
            rows[(r["capture_id"], txt(c["cid"]))] = (
                r["capture_id"], txt(c["cid"]), txt(c.get("aweme_id")), txt(c.get("text")),
                num(c.get("create_time")), txt(get(c, "user", "uid")),
                txt(c.get("digg_count")) if c.get("digg_count") is not None else "0",
                txt(c.get("reply_comment_total")), txt(c.get("ip_label")),
                r["root_id"] if r["kind"] == "reply_page" else None)
    return list(rows.values())


def strip_inline_tags(s):
    return re.sub(r"<.*?>", "", s) if isinstance(s, str) else s


def wb_time(s):
    if not isinstance(s, str):
        return None, None
    try:
        t = dt.datetime.strptime(s, "%a %b %d %H:%M:%S %z %Y")
    except ValueError:
        return None, None
    return int(t.timestamp()), t.astimezone(CN).strftime("%Y-%m-%d %H:%M:%S") + "+08:00"


def wb_comments(folder):
    rows = {}
    for r, d in successful(folder, "wb", ["comment_page"]):
        items = []
        for c in _as_list(get(d, "data", "data")):
            if not isinstance(c, dict):
                continue
            items.append(c)
            if isinstance(c.get("comments"), list):
                items.extend(x for x in c["comments"] if isinstance(x, dict))
        for c in items:
            if c.get("id") is None:
                continue
            epoch, text = wb_time(c.get("created_at"))
            u = c.get("user") or {}
            src = c.get("source")
            rows[(r["capture_id"], txt(c["id"]))] = (
                r["capture_id"], txt(c["id"]), r["parent_id"], strip_inline_tags(c.get("text")), epoch, text,
                txt(c.get("like_count")), txt(c.get("total_number")), txt(c.get("rootid")),
                src.replace("来自", "") if isinstance(src, str) else "",
                txt(u.get("id")), txt(u.get("screen_name")), txt(u.get("gender")), txt(u.get("profile_url")),
                txt(u.get("profile_image_url")), ms(r["captured_at"]))
    return list(rows.values())


def bili_comments(folder):
    rows = {}
    for r, d in successful(folder, "bili", ["comment_page", "reply_page"]):
        for c in _as_list(get(d, "data", "replies")):
            if not isinstance(c, dict) or c.get("rpid") is None:
                continue
            m = c.get("member") or {}
            rows[(r["capture_id"], txt(c["rpid"]))] = (
                r["capture_id"], txt(c["rpid"]), txt(c.get("oid")),
                txt(c.get("parent")) if c.get("parent") is not None else "0",
                txt(get(c, "content", "message")), num(c.get("ctime")), txt(c.get("rcount")),
                txt(c.get("like")), txt(m.get("mid")), txt(m.get("uname")), txt(m.get("sex")),
                txt(m.get("sign")), txt(m.get("avatar")), ms(r["captured_at"]))
    return list(rows.values())


def _filled(*vals):
    for v in vals:
        if v is not None and v != "":
            return v
    return None


def ks_comments(folder):
    rows = {}
    for r, d in successful(folder, "ks", ["comment_page", "reply_page"]):
        items = (get(d, "data", "visionCommentList", "rootCommentsV2") if r["kind"] == "comment_page"
                 else get(d, "data", "visionSubCommentList", "subCommentsV2"))
        for c in _as_list(items):
            if not isinstance(c, dict):
                continue
            cid = txt(_filled(c.get("comment_id"), c.get("commentId")))
            if cid is None:
                continue
            rows[(r["capture_id"], cid)] = (
                r["capture_id"], cid, r["parent_id"], txt(_filled(c.get("author_id"), c.get("authorId"))),
                txt(_filled(c.get("author_name"), c.get("authorName"))), txt(c.get("headurl")),
                txt(c.get("content")), num(c.get("timestamp")),
                txt(_filled(c.get("commentCount"), c.get("subCommentCount"))), ms(r["captured_at"]))
    return list(rows.values())


def zhihu_comments(folder):
    rows = {}
    for r, d in successful(folder, "zhihu", ["comment_page", "reply_page"]):
        for c in _as_list(d.get("data")):
            if not isinstance(c, dict) or c.get("type") != "comment" or c.get("id") is None:
                continue
            ip = next((t.get("text") for t in _as_list(c.get("comment_tag")) if isinstance(t, dict)
                       and t.get("type") == "ip_info"), None)
            a = c.get("author") or {}
            rows[(r["capture_id"], txt(c["id"]))] = (
                r["capture_id"], txt(c["id"]), txt(c.get("reply_comment_id")), html_text(c.get("content")),
                num(c.get("created_time")), ip if ip is not None else "", num(c.get("child_comment_count")),
                num(c.get("like_count")) or 0, num(c.get("dislike_count")) or 0, r["parent_id"],
                txt(a.get("id")), f"https://www.zhihu.com/people/{a.get('url_token')}"
                if a.get("url_token") is not None else None, txt(a.get("name")), txt(a.get("avatar_url")))
    return list(rows.values())


def html_text(s):
    if s is None:
        return None
    s = re.sub(r"<script[^>]*>.*?</script>", "", s, flags=re.S)
    s = re.sub(r"<style[^>]*>.*?</style>", "", s, flags=re.S)
    return re.sub(r"<[^>]+>", "", s).strip()


def best_rendition(folder):
    rows = []
    for r, d in successful(folder, "bili", ["play_url"]):
        durl = [e for e in _as_list(get(d, "data", "durl")) if isinstance(e, dict)]
        if not durl:
            continue
        best = None
        for e in durl:
            size = num(e.get("size"))
            if best is None or (size is not None and (best[0] is None or size > best[0])):
                best = (size, e.get("url"))
        rows.append((r["capture_id"], r["parent_id"], best[1], best[0]))
    return rows


def trim_page_chain(folder):
    chains = {}
    for r, d in successful(folder, kinds=["comment_page"]):
        key = (r["run_id"], r["platform"], r["parent_id"])
        page = chains.setdefault(key, {})
        if r["page_no"] not in page or r["capture_id"] < page[r["page_no"]][0]["capture_id"]:
            page[r["page_no"]] = (r, d)
    rows = []
    for key, pages in chains.items():
        prev_off = None
        for no in sorted(pages):
            r, d = pages[no]
            p = r["platform"]
            if p == "zhihu":
                data = d.get("data")
                nxt = get(d, "paging", "next")
                m = re.search(r"[?&]offset=([^&#]*)", nxt) if isinstance(nxt, str) else None
                off = m.group(1) if m else ""
                if not (isinstance(data, list) and data) or (prev_off is not None and off == prev_off):
                    break
                prev_off = off
            rows.append((r["capture_id"], r["run_id"], p, r["parent_id"], r["page_no"]))
            if p == "xhs":
                end = get(d, "data", "has_more") is False
            elif p == "dy":
                end = d.get("has_more") == 0
            elif p == "ks":
                end = get(d, "data", "visionCommentList", "pcursorV2") == "no_more"
            elif p == "wb":
                end = get(d, "data", "max_id") == 0
            elif p == "bili":
                cur = get(d, "data", "cursor")
                end = not isinstance(cur, dict) or cur.get("is_end") is True
            else:
                end = get(d, "paging", "is_end") is True
            if end:
                break
    return rows


def parse_post_refs(folder):
    rows = []
    for r in table(folder, "post_refs"):
        if r["entity"] != "post" or r["platform"] not in ("dy", "xhs", "bili", "ks", "zhihu"):
            continue
        ref = r["ref"].strip()
        p = r["platform"]
        pid = rtype = token = question = None
        if p == "dy":
            modal = re.search(r"[?&]modal_id=([^&#]*)", ref)
            video = re.search(r"/video/([0-9]+)", ref)
            if re.fullmatch(r"[0-9]+", ref):
                pid, rtype = ref, "normal"
            elif "v.douyin.com" in ref or "v.dy.example" in ref or (
                    ref.startswith("http") and len(ref) < 50 and "video" not in ref):
                rtype = "short"
            elif modal and modal.group(1):
                pid, rtype = modal.group(1), "modal"
            elif video:
                pid, rtype = video.group(1), "normal"
        elif p == "xhs":
            seg = re.sub(r"[?#].*$", "", ref).rstrip("/").rsplit("/", 1)[-1]
            if seg:
                pid, rtype = seg, "normal"
                m = re.search(r"[?&]xsec_token=([^&#]*)", ref)
                token = m.group(1) if m and m.group(1) else None
        elif p == "bili":
            m = re.search(r"/video/(BV[0-9A-Za-z]+)", ref)
            if ref.startswith("BV"):
                pid, rtype = ref, "normal"
            elif m:
                pid, rtype = m.group(1), "normal"
        elif p == "ks":
            m = re.search(r"/short-video/([^/?#]+)", ref)
            if "://" not in ref and ref:
                pid, rtype = ref, "normal"
            elif m:
                pid, rtype = m.group(1), "normal"
        elif p == "zhihu":
            segs = re.sub(r"[?#].*$", "", ref).rstrip("/").split("/")
            for marker, kind in (("/answer/", "answer"), ("/p/", "article"), ("/zvideo/", "zvideo")):
                if marker in ref:
                    pid, rtype = segs[-1], kind
                    if kind == "answer" and len(segs) >= 3:
                        question = segs[-3]
                    break
        rows.append((r["ref_id"], p, pid, rtype, token, question))
    return rows
