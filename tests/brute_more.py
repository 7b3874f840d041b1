"""More plain-Python statements: selection, chains, exports and merges."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

from brute import (CN, _as_list, get, loads, ms, num, search_hit_ids, successful, table, txt,
                   wb_cards)


def new_records(folder):
    history = {(r["post_id"] or "").strip() for r in table(folder, "note_store") if r["platform"] == "dy"}
    first = {}
    for r, d in sorted(successful(folder, "dy", ["search_page"]), key=lambda x: x[0]["capture_id"]):
        for pos, pid in enumerate(search_hit_ids("dy", d)):
            k = txt(pid).strip() if pid is not None else ""
            if not k or k in first:
                continue
            first[k] = (k, r["capture_id"], pos)
    return [v for k, v in first.items() if k not in history]


PAGE = {"xhs": 20, "ks": 20, "bili": 20, "zhihu": 20, "dy": 10, "wb": 10}


def page_range(folder, start=1, m=100):
    pages = {}
    for r, d in successful(folder, kinds=["search_page"]):
        key = (r["platform"], r["run_id"], r["source_keyword"], r["page_no"])
        if key not in pages or r["capture_id"] < pages[key][0]["capture_id"]:
            pages[key] = (r, d)
    rows = []
    for (p, run, kw, no), (r, d) in pages.items():
        z = PAGE[p]
        if not (start <= no <= start + max(m, z) // z - 1):
            continue
        for pos, pid in enumerate(search_hit_ids(p, d)):
            rows.append((p, run, kw, no, pos, txt(pid)))
    return rows


def feed_ids(p, d):
    if p == "xhs":
        return [get(n, "note_id") for n in _as_list(get(d, "data", "notes"))]
    if p == "dy":
        return [get(a, "aweme_id") for a in _as_list(d.get("aweme_list"))]
    if p == "ks":
        return [get(f, "photo", "id") for f in _as_list(get(d, "data", "visionProfilePhotoList", "feeds"))]
    if p == "bili":
        return [get(v, "aid") for v in _as_list(get(d, "data", "list", "vlist"))]
    if p == "wb":
        return [get(m, "id") for _, m in wb_cards(d, False)]
    if p == "zhihu":
        return [get(x, "id") for x in _as_list(d.get("data"))]
    return []


def owner_feed(folder, cap=100):
    seen = {}
    for r, d in successful(folder, kinds=["creator_feed"]):
        for pos, pid in enumerate(feed_ids(r["platform"], d)):
            if pid is None:
                continue
            key = (r["platform"], r["parent_id"], txt(pid))
            order = (r["page_no"], r["capture_id"], pos)
            if key not in seen or order < seen[key]:
                seen[key] = order
    per = defaultdict(list)
    for (p, c, pid), order in seen.items():
        per[(p, c)].append((order, pid))
    rows = []
    for (p, c), items in per.items():
        for rank, (_, pid) in enumerate(sorted(items), 1):
            if p == "xhs" and rank > cap:
                break
            rows.append((p, c, pid, rank))
    return rows


def _dy_items(folder, kind):
    out = []
    for r, d in successful(folder, "dy", [kind]):
        for pos, c in enumerate(_as_list(d.get("comments"))):
            if isinstance(c, dict):
                out.append((r, pos, c))
    return out


def thread_budget(folder, n=500):
    pages = {}
    for r, pos, c in _dy_items(folder, "comment_page"):
        key = (r["run_id"], r["parent_id"], r["page_no"])
        if key not in pages or r["capture_id"] < pages[key]:
            pages[key] = r["capture_id"]
    replies = defaultdict(set)
    for r, pos, c in _dy_items(folder, "reply_page"):
        if c.get("cid") is not None:
            replies[(r["run_id"], r["root_id"])].add(txt(c["cid"]))
    roots = defaultdict(list)
    for r, pos, c in _dy_items(folder, "comment_page"):
        if pages.get((r["run_id"], r["parent_id"], r["page_no"])) != r["capture_id"]:
            continue
        if txt(c.get("aweme_id")) != r["parent_id"]:
            continue
        roots[(r["run_id"], r["parent_id"], r["page_no"])].append((pos, txt(c.get("cid"))))
    chains = defaultdict(dict)
    for (run, post, no), items in roots.items():
        chains[(run, post)][no] = sorted(items)
    rows = []
    for (run, post), by_page in chains.items():
        used = 0
        for no in sorted(by_page):
            page_used = 0
            for j, (_, cid) in enumerate(by_page[no], 1):
                k = len(replies.get((run, cid), ()))
                if j + used <= n:
                    rows.append((run, post, no, j, cid, k))
                page_used += 1 + k
            used += page_used
    return rows


def attach_replies(folder, n=500):
    first = {}
    for r, pos, c in _dy_items(folder, "comment_page"):
        if txt(c.get("aweme_id")) != r["parent_id"] or c.get("cid") is None:
            continue
        key = (r["parent_id"], txt(c["cid"]))
        order = (r["page_no"], r["capture_id"], pos)
        if key not in first or order < first[key]:
            first[key] = order
    per = defaultdict(list)
    for (post, cid), order in first.items():
        per[post].append((order, cid))
    kept = {}
    for post, items in per.items():
        for _, cid in sorted(items)[:n]:
            kept[(post, cid)] = True
    root_post = {cid: post for post, cid in kept}
    rows = {(post, cid): (post, cid, None, False) for post, cid in kept}
    for r, pos, c in _dy_items(folder, "reply_page"):
        post = root_post.get(r["root_id"])
        if post is None or c.get("cid") is None:
            continue
        key = (post, txt(c["cid"]))
        if key not in rows:
            rows[key] = (post, txt(c["cid"]), r["root_id"], True)
    return list(rows.values())


def cap_per_parent(folder, n=100):
    per = defaultdict(list)
    for r, d in successful(folder, "bili", ["fans_page", "followings_page"]):
        for pos, m in enumerate(_as_list(get(d, "data", "list"))):
            per[(r["kind"], r["parent_id"])].append(((r["page_no"], r["capture_id"], pos), txt(get(m, "mid"))))
    rows = []
    for (kind, creator), items in per.items():
        for rank, (_, uid) in enumerate(sorted(items)[:n], 1):
            rows.append((kind, creator, rank, uid))
    return rows


def follow_graph_build(folder):
    prof = {}
    for r, d in successful(folder, "bili", ["creator_profile"]):
        c = get(d, "data", "card") or {}
        if r["parent_id"] not in prof or r["capture_id"] > prof[r["parent_id"]][0]:
            prof[r["parent_id"]] = (r["capture_id"], c.get("name"), c.get("sign"), c.get("face"))
    edges = {}
    for r, d in successful(folder, "bili", ["fans_page", "followings_page"]):
        cp = prof.get(r["parent_id"], (None, None, None, None))
        for pos, m in enumerate(_as_list(get(d, "data", "list"))):
            if not isinstance(m, dict):
                continue
            listed = (txt(m.get("mid")), m.get("uname"), m.get("sign"), m.get("face"))
            creator = (r["parent_id"], cp[1], cp[2], cp[3])
            up, fan = (creator, listed) if r["kind"] == "fans_page" else (listed, creator)
            if up[0] is None or fan[0] is None:
                continue
            key = (up[0], fan[0])
            order = (r["capture_id"], pos)
            if key not in edges or order > edges[key][0]:
                edges[key] = (order, (up[0], fan[0], up[1], fan[1], up[2], fan[2], up[3], fan[3]))
    return [v for _, v in edges.values()]


def daily_quota(folder, start="2024-02-01", end="2024-04-30", per_day=5, total=100):
    first = {}
    for r, d in successful(folder, "bili", ["search_page"]):
        for pos, h in enumerate(_as_list(get(d, "data", "result"))):
            key = (r["source_keyword"], txt(get(h, "aid")))
            order = (r["capture_id"], pos)
            if key not in first or order < first[key][0]:
                first[key] = (order, num(get(h, "pubdate")))
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    per = defaultdict(lambda: defaultdict(list))
    for (kw, aid), (order, pub) in first.items():
        if pub is None:
            continue
        day = dt.datetime.fromtimestamp(pub, CN).date()
        if lo <= day <= hi:
            per[kw][day].append((order, aid))
    rows = []
    for kw, days in per.items():
        rank = 0
        for day in sorted(days):
            for _, aid in sorted(days[day])[:per_day]:
                if rank >= total:
                    break
                rank += 1
                rows.append((kw, rank, aid, day))
    return rows


def select_posts(folder):
    from brute import parse_post_refs
    refs = [(r[1], r[2], r[0]) for r in parse_post_refs(folder) if r[1] in ("dy", "ks", "bili") and r[2]]
    details = []
    for r, d in successful(folder, ["dy", "ks", "bili"], ["detail", "video_detail"]):
        p = r["platform"]
        if p == "dy" and r["kind"] == "detail":
            pid = txt(get(d, "aweme_detail", "aweme_id"))
            match = pid
        elif p == "ks" and r["kind"] == "detail":
            pid = txt(get(d, "data", "visionVideoDetail", "photo", "id"))
            match = pid
        elif p == "bili" and r["kind"] == "video_detail":
            pid = txt(get(d, "data", "View", "aid"))
            match = txt(get(d, "data", "View", "bvid"))
        else:
            continue
        if pid is not None:
            details.append((p, pid, match, r["capture_id"]))
    out = {}
    for p, pid, match, cid in details:
        names = {ref for rp, rid, ref in refs if rp == p and rid == match}
        if not names:
            continue
        cur = out.setdefault((p, pid), [cid, set()])
        cur[0] = max(cur[0], cid)
        cur[1] |= names
    return [(p, pid, v[0], len(v[1])) for (p, pid), v in out.items()]


def resolve_short_links(folder):
    links = {}
    for s in table(folder, "short_links"):
        if s["status"] in (301, 302, 303, 307, 308) and s["location"] is not None:
            if s["short_url"] not in links or s["captured_at"] > links[s["short_url"]][0]:
                links[s["short_url"]] = (s["captured_at"], s["location"])
    rows = []
    for r in table(folder, "post_refs"):
        if r["platform"] != "dy" or r["entity"] != "post":
            continue
        ref = r["ref"].strip()
        short = "v.douyin.com" in ref or "v.dy.example" in ref or (
            ref.startswith("http") and len(ref) < 50 and "video" not in ref)
        if not short or ref not in links:
            continue
        m = re.search(r"/video/([0-9]+)", links[ref][1])
        if m:
            rows.append((r["ref_id"], ref, m.group(1)))
    return rows


def _dy_export_records(folder):
    out = []
    for r in table(folder, "export_lines"):
        name = r["path"].rsplit("/", 1)[-1]
        if "/douyin/jsonl/" not in r["path"] or "_comments_" not in name:
            continue
        rec = re.sub("^﻿", "", r["line"]).strip()
        d = loads(rec)
        if d is not None:
            out.append((r["path"], r["line_no"], d, rec))
    return out


def require_keys(folder):
    return [(p, n, txt(d["comment_id"])) for p, n, d, _ in _dy_export_records(folder)
            if d.get("comment_id") is not None and txt(d["comment_id"]).strip() != ""]


def _date(v):
    if v is None:
        return ""
    s = txt(v)
    if re.fullmatch(r"[0-9]+", s):
        x = int(s)
        if x > 10 ** 12:
            x //= 1000
        return dt.datetime.fromtimestamp(x, CN).strftime("%Y-%m-%d")
    return s


def export_comments_csv(folder):
    fields = ["comment_id", "aweme_id", "content", "create_time", "user_id", "like_count",
              "sub_comment_count", "ip_location"]
    rows = []
    for p, n, d, _ in _dy_export_records(folder):
        vals = [txt(d.get(f)) if d.get(f) is not None else "" for f in fields]
        vals[3] = _date(d.get("create_time"))
        rows.append((p, n, *vals))
    return rows


def _merge_sides(folder):
    target, source, invalid = [], [], 0
    for r in sorted(table(folder, "export_lines"), key=lambda x: (x["path"], x["line_no"])):
        if "/douyin/jsonl/" not in r["path"]:
            continue
        name = r["path"].rsplit("/", 1)[-1]
        side = "target" if name == "merged_comments.jsonl" else ("source" if "_comments_" in name else None)
        if side is None:
            continue
        rec = re.sub("^﻿", "", r["line"]).strip()
        if rec == "":
            continue
        d = loads(rec)
        if d is None:
            invalid += 1
            continue
        key = txt(d["comment_id"]) if d.get("comment_id") is not None else \
            "record:" + json.dumps(d, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
        (target if side == "target" else source).append((r["path"], r["line_no"], key))
    return target, source, invalid


def merge_report(folder):
    target, source, invalid = _merge_sides(folder)
    keys = {k for _, _, k in target}
    added = 0
    for _, _, k in source:
        if k not in keys:
            keys.add(k)
            added += 1
    return [(len(target), len(source), added, len(source) - added, invalid)]


def merge_comment_exports_without_record_keys(folder):
    """Merged rows whose key is a comment id (record keys are left open)."""
    target, source, _ = _merge_sides(folder)
    keys = {k for _, _, k in target}
    rows = [("target", p, n, k) for p, n, k in target]
    for p, n, k in source:
        if k not in keys:
            keys.add(k)
            rows.append(("source", p, n, k))
    return [(i, s, p, n, k) for i, (s, p, n, k) in enumerate(rows, 1)]


def renumber_ids(folder):
    recs = sorted(_dy_export_records(folder), key=lambda x: (x[0], x[1]))
    width = len(str(len(recs)))
    return [(p, n, txt(d.get("comment_id")) if d.get("comment_id") is not None else "", str(i).zfill(width))
            for i, (p, n, d, _) in enumerate(recs, 1)]


def _files(folder):
    files = defaultdict(list)
    for r in table(folder, "export_lines"):
        files[r["path"]].append(r)
    return files


def dataset_inventory(folder):
    rows = []
    for path, lines in _files(folder).items():
        m = re.search(r"(?:^|/)data/([^/]+)/([^/]+)/", path)
        plat, fmt = (m.group(1), m.group(2)) if m else ("", "")
        recs = [re.sub("^﻿", "", x["line"]).strip() for x in lines]
        if fmt == "json":
            nonblank = [x for x in recs if x]
            arr = None
            if len(nonblank) == 1:
                try:
                    arr = json.loads(nonblank[0])
                except ValueError:
                    arr = None
            count = len(arr) if isinstance(arr, list) else 0
        else:
            count = sum(1 for x in recs if loads(x) is not None)
        size = sum(len(x["line"].encode("utf-8")) + 1 for x in lines)
        dm = re.search(r"(\d{4}-\d{2}-\d{2})", path.rsplit("/", 1)[-1])
        try:
            day = dt.date.fromisoformat(dm.group(1)) if dm else None
        except ValueError:
            day = None
        rows.append((path, plat, fmt, count, size, day))
    return rows


def dataset_stats(folder):
    inv = dataset_inventory(folder)
    rows = [("all", None, len(inv), sum(r[4] for r in inv))]
    for idx, name in ((1, "platform"), (2, "format")):
        groups = defaultdict(list)
        for r in inv:
            groups[r[idx]].append(r)
        rows += [(name, k, len(v), sum(r[4] for r in v)) for k, v in groups.items()]
    return rows


def media_urls(folder):
    rows = []
    for r, d in successful(folder, "dy", ["detail"]):
        a = d.get("aweme_detail")
        if not isinstance(a, dict):
            continue
        imgs = [(_as_list(i.get("url_list")) or [None])[-1] for i in _as_list(a.get("images"))
                if isinstance(i, dict)]
        v = a.get("video") or {}

        def second(k):
            lst = _as_list(get(v, k, "url_list"))
            return lst[1] if len(lst) > 1 else None
        cover = second("raw_cover") or second("origin_cover")
        chosen = next((lst for lst in (_as_list(get(v, k, "url_list")) for k in
                                        ("play_addr_h264", "play_addr_256", "play_addr")) if lst), [])
        video = chosen[-1] if len(chosen) >= 2 else None
        rows.append((r["capture_id"], txt(a.get("aweme_id")), tuple(imgs), cover, video,
                     get(a, "music", "play_url", "uri")))
    return rows


def stream_log_levels(folder):
    rows = []
    for r in table(folder, "run_logs"):
        line = r["line"]
        if not line.strip():
            continue
        u = line.upper()
        if "ERROR" in u or "FAILED" in u:
            lv = "error"
        elif "WARN" in u:
            lv = "warning"
        elif "SUCCESS" in u or "完成" in line or "成功" in line:
            lv = "success"
        elif "DEBUG" in u:
            lv = "debug"
        else:
            lv = "info"
        rows.append((r["run_id"], r["line_no"], line, lv))
    return rows


def _dy_stream_records(folder):
    out = []
    for r, d in successful(folder, "dy", ["comment_page", "reply_page"]):
        for pos, c in enumerate(_as_list(d.get("comments"))):
            if isinstance(c, dict) and txt(c.get("aweme_id")) == r["parent_id"] and c.get("cid") is not None:
                out.append((r, pos, c))
    return out


def stream_new_records(folder):
    history = {r["comment_id"] for r in table(folder, "comment_store") if r["platform"] == "dy"}
    first = {}
    for r, pos, c in _dy_stream_records(folder):
        cid = txt(c["cid"])
        if cid not in first or r["capture_id"] < first[cid][2]:
            first[cid] = (cid, txt(c.get("aweme_id")), r["capture_id"])
    return [v for k, v in first.items() if k not in history]


def stream_upsert(folder):
    cur = {}
    for r, pos, c in _dy_stream_records(folder):
        cid = txt(c["cid"])
        rec = (txt(c.get("aweme_id")), txt(c.get("text")),
               txt(c.get("digg_count")) if c.get("digg_count") is not None else "0", ms(r["captured_at"]))
        if cid not in cur:
            cur[cid] = [r["capture_id"], rec, r["capture_id"], ms(r["captured_at"])]
        else:
            if r["capture_id"] > cur[cid][0]:
                cur[cid][0], cur[cid][1] = r["capture_id"], rec
            if r["capture_id"] < cur[cid][2]:
                cur[cid][2], cur[cid][3] = r["capture_id"], ms(r["captured_at"])
    return [(cid, v[1][0], v[1][1], v[1][2], v[3], v[1][3]) for cid, v in cur.items()]


def stream_cap_per_parent(folder, n=500):
    per = defaultdict(list)
    for r, pos, c in _dy_stream_records(folder):
        if r["kind"] == "comment_page":
            per[r["parent_id"]].append(((r["capture_id"], pos), txt(c["cid"])))
    rows = []
    for post, items in per.items():
        taken = []
        for _, cid in sorted(items):
            if cid not in taken:
                taken.append(cid)
            if len(taken) >= n:
                break
        rows += [(post, i, cid) for i, cid in enumerate(taken, 1)]
    return rows


def search_crawl_store(folder):
    stored = {(r["platform"], r["post_id"]) for r in table(folder, "note_store")}
    first = {}
    for r, d in successful(folder, kinds=["search_page"]):
        if r["mode"] != "search":
            continue
        for pid in search_hit_ids(r["platform"], d):
            if pid is None:
                continue
            key = (r["platform"], r["source_keyword"], txt(pid))
            first[key] = min(first.get(key, r["capture_id"]), r["capture_id"])
    return [(p, kw, pid, (p, pid) not in stored, cid) for (p, kw, pid), cid in first.items()]


def keyword_daily_hits(folder):
    stored = {(r["platform"], r["post_id"]) for r in table(folder, "note_store")}
    found = set()
    for r, d in successful(folder, kinds=["search_page"]):
        day = r["captured_at"].astimezone(CN).date()
        for pid in search_hit_ids(r["platform"], d):
            if pid is not None:
                found.add((r["platform"], r["source_keyword"], day, txt(pid)))
    counts = defaultdict(lambda: [0, 0])
    for p, kw, day, pid in found:
        counts[(p, kw, day)][0] += 1
        counts[(p, kw, day)][1] += (p, pid) not in stored
    return [(p, kw, day, a, b) for (p, kw, day), (a, b) in counts.items()]


def _key(v):
    return (v is not None, v)


def creator_post_stats(folder):
    latest = {}
    for r in table(folder, "note_store"):
        key = (r["platform"], r["post_id"])
        order = tuple(_key(r[c]) for c in ("last_modify_ts", "user_id", "liked_count", "comment_count",
                                           "share_count", "create_time"))
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r)
    agg = defaultdict(list)
    for _, r in latest.values():
        if r["user_id"] is not None:
            agg[(r["platform"], r["user_id"])].append(r)

    def digits(v):
        m = re.search(r"[0-9]+", v or "")
        return int(m.group(0)) if m else 0

    def secs(v):
        return None if v is None else (v // 1000 if v > 10 ** 12 else v)
    rows = []
    for (p, u), rs in agg.items():
        ts = [secs(r["create_time"]) for r in rs if r["create_time"] is not None]
        rows.append((p, u, len(rs), sum(digits(r["liked_count"]) for r in rs),
                     sum(digits(r["comment_count"]) for r in rs), sum(digits(r["share_count"]) for r in rs),
                     min(ts) if ts else None, max(ts) if ts else None))
    return rows


def rank_comments(folder, n=10):
    latest = {}
    for r in table(folder, "comment_store"):
        key = (r["platform"], r["comment_id"])
        if key not in latest or r["last_modify_ts"] > latest[key]["last_modify_ts"]:
            latest[key] = r
    per = defaultdict(list)
    for r in latest.values():
        m = re.search(r"[0-9]+", r["like_count"] or "")
        likes = int(m.group(0)) if m else 0
        per[(r["platform"], r["post_id"])].append((likes, r["create_time"], r["comment_id"]))
    rows = []
    for (p, post), items in per.items():
        items.sort(key=lambda x: (-x[0], -(x[1] if x[1] is not None else -2 ** 62), x[2]))
        rows += [(p, post, i, cid, likes) for i, (likes, _, cid) in enumerate(items[:n], 1)]
    return rows
