"""Plain-Python statements for the per-platform record jobs, page state,
upserts and reference parsing."""

from __future__ import annotations

import re
import urllib.parse
from collections import defaultdict

from brute import (_as_list, get, html_text, ms, num, strip_inline_tags, successful, table, txt,
                   wb_cards, wb_time)


def _nonempty(v):
    return v if v not in (None, "") else None


def _xhs_card(d):
    items = get(d, "data", "items")
    return get(items, 0, "note_card") if isinstance(items, list) and items else None


def _xhs_videos(n):
    if n.get("type") != "video":
        return []
    key = _nonempty(get(n, "video", "consumer", "origin_video_key")) or \
        _nonempty(get(n, "video", "consumer", "originVideoKey"))
    if key is not None:
        return ["http://sns-video-bd.xhscdn.com/" + txt(key)]
    return [txt(h.get("master_url")) for h in _as_list(get(n, "video", "media", "stream", "h264"))
            if isinstance(h, dict) and h.get("master_url") is not None]


def _xhs_images(n):
    out = []
    for i in _as_list(n.get("image_list")):
        if not isinstance(i, dict):
            continue
        u = _nonempty(i.get("url_default"))
        u = u if u is not None else i.get("url")
        if u is not None:
            out.append(txt(u))
    return out


def xhs_notes(folder):
    rows = []
    for r, d in successful(folder, "xhs", ["detail"]):
        n = _xhs_card(d)
        if not isinstance(n, dict):
            continue
        title = n.get("title")
        if title in (None, ""):
            title = n.get("desc")[:255] if isinstance(n.get("desc"), str) else None
        ii = n.get("interact_info") or {}
        tags = [txt(t.get("name")) for t in _as_list(n.get("tag_list")) if isinstance(t, dict)
                and t.get("type") == "topic" and t.get("name") is not None]
        token = n.get("xsec_token")
        rows.append((r["capture_id"], txt(n.get("note_id")), txt(n.get("type")), txt(title), txt(n.get("desc")),
                     ",".join(_xhs_videos(n)), num(n.get("time")), num(n.get("last_update_time")),
                     txt(get(n, "user", "user_id")), txt(get(n, "user", "nickname")), txt(get(n, "user", "avatar")),
                     txt(ii.get("liked_count")), txt(ii.get("collected_count")), txt(ii.get("comment_count")),
                     txt(ii.get("share_count")), txt(n.get("ip_location")), ",".join(_xhs_images(n)),
                     ",".join(tags),
                     None if n.get("note_id") is None else
                     f"https://www.xiaohongshu.com/explore/{txt(n.get('note_id'))}?xsec_token="
                     f"{txt(token) if token is not None else ''}&xsec_source=pc_search",
                     r["source_keyword"], txt(token), ms(r["captured_at"])))
    return rows


def xhs_comments(folder):
    rows = {}
    for r, d in successful(folder, "xhs", ["comment_page", "reply_page"]):
        items = []
        for c in _as_list(get(d, "data", "comments")):
            if not isinstance(c, dict):
                continue
            items.append(c)
            if r["kind"] == "comment_page":
                items.extend(x for x in _as_list(c.get("sub_comments")) if isinstance(x, dict))
        for c in items:
            if c.get("id") is None:
                continue
            pics = [txt(p.get("url_default")) for p in _as_list(c.get("pictures")) if isinstance(p, dict)
                    and p.get("url_default") is not None]
            u = c.get("user_info") or {}
            tid = get(c, "target_comment", "id")
            key = (r["capture_id"], txt(c["id"]))
            if key in rows:
                continue
            rows[key] = (r["capture_id"], txt(c["id"]), num(c.get("create_time")), txt(c.get("ip_location")),
                         txt(c.get("note_id")), txt(c.get("content")), txt(u.get("user_id")),
                         txt(u.get("nickname")), txt(u.get("image")),
                         txt(c.get("sub_comment_count")) if c.get("sub_comment_count") is not None else "0",
                         ",".join(pics), txt(tid) if tid is not None else "0",
                         txt(c.get("like_count")) if c.get("like_count") is not None else "0",
                         ms(r["captured_at"]))
    return list(rows.values())


def dy_creators(folder):
    rows = []
    for r, d in successful(folder, "dy", ["creator_profile"]):
        u = d.get("user")
        if not isinstance(u, dict):
            continue
        g = u.get("gender")
        gender = {1: "Male", 2: "Female"}.get(g, "Unknown") if not isinstance(g, bool) else "Unknown"
        uri = get(u, "avatar_300x300", "uri")
        rows.append((r["capture_id"], r["parent_id"], txt(u.get("nickname")), gender,
                     None if uri is None else
                     f"https://p3-pc.douyinpic.com/img/{txt(uri)}~c5_300x300.jpeg?from=2956013662",
                     txt(u.get("signature")), txt(u.get("ip_location")), txt(u.get("following_count")),
                     txt(u.get("max_follower_count")), txt(u.get("total_favorited")), txt(u.get("aweme_count")),
                     ms(r["captured_at"])))
    return rows


def ks_videos(folder):
    rows = {}
    for r, d in successful(folder, "ks"):
        data = d.get("data") or {}
        items = _as_list(get(data, "visionSearchPhoto", "feeds")) + _as_list(get(data, "visionProfilePhotoList", "feeds"))
        if isinstance(data, dict) and isinstance(data.get("visionVideoDetail"), dict):
            items.append(data["visionVideoDetail"])
        for it in items:
            if not isinstance(it, dict) or get(it, "photo", "id") is None:
                continue
            ph = it["photo"]
            a = it.get("author") or {}
            cap = ph.get("caption")
            vid = txt(ph["id"])
            rows.setdefault((r["capture_id"], vid), (
                r["capture_id"], vid, txt(it.get("type")), cap[:500] if isinstance(cap, str) else txt(cap),
                cap[:500] if isinstance(cap, str) else txt(cap), num(ph.get("timestamp")), txt(a.get("id")),
                txt(a.get("name")), txt(a.get("headerUrl")), txt(ph.get("realLikeCount")), txt(ph.get("viewCount")),
                f"https://www.kuaishou.com/short-video/{vid}", txt(ph.get("coverUrl")), txt(ph.get("photoUrl")),
                r["source_keyword"], ms(r["captured_at"])))
    return list(rows.values())


def ks_creators(folder):
    rows = []
    for r, d in successful(folder, "ks", ["creator_profile"]):
        up = get(d, "data", "visionProfile", "userProfile")
        if up is None:
            continue
        pr = up.get("profile") or {}
        oc = up.get("ownerCount") or {}
        g = pr.get("gender")
        gender = "Female" if g == "F" else ("Male" if g in ("M", "m") else "Unknown")
        rows.append((r["capture_id"], r["parent_id"], txt(pr.get("user_name")), gender, txt(pr.get("headurl")),
                     txt(pr.get("user_text")), "", txt(oc.get("follow")), txt(oc.get("fan")),
                     txt(oc.get("photo_public")), ms(r["captured_at"])))
    return rows


def bili_videos(folder):
    rows = []
    for r, d in successful(folder, "bili", ["video_detail"]):
        v = get(d, "data", "View")
        if not isinstance(v, dict):
            continue
        st = v.get("stat") or {}
        o = v.get("owner") or {}
        aid = txt(v.get("aid"))
        rows.append((r["capture_id"], aid, None if aid is None else f"https://www.bilibili.com/video/av{aid}",
                     txt(o.get("mid")), txt(o.get("name")), txt(o.get("face")), num(st.get("like")), "video",
                     v["title"][:500] if isinstance(v.get("title"), str) else txt(v.get("title")),
                     v["desc"][:500] if isinstance(v.get("desc"), str) else txt(v.get("desc")),
                     num(v.get("pubdate")), txt(st.get("dislike")), txt(st.get("view")), txt(st.get("favorite")),
                     txt(st.get("share")), txt(st.get("coin")), txt(st.get("danmaku")), txt(st.get("reply")),
                     txt(v.get("pic")), r["source_keyword"], ms(r["captured_at"])))
    return rows


def bili_creators(folder):
    rows = []
    for r, d in successful(folder, "bili", ["video_detail", "creator_profile"]):
        if r["kind"] == "video_detail":
            c, likes = get(d, "data", "Card", "card"), get(d, "data", "Card", "like_num")
        else:
            c, likes = get(d, "data", "card"), get(d, "data", "like_num")
        if not isinstance(c, dict):
            continue
        rows.append((r["capture_id"], txt(c.get("mid")), txt(c.get("name")), txt(c.get("sex")), txt(c.get("sign")),
                     txt(c.get("face")), num(c.get("fans")), num(likes),
                     num(get(c, "level_info", "current_level")), num(get(c, "official_verify", "type")),
                     ms(r["captured_at"])))
    return rows


def bili_dynamics(folder):
    names = {}
    for r, d in successful(folder, "bili", ["creator_profile"]):
        if r["parent_id"] not in names or r["capture_id"] > names[r["parent_id"]][0]:
            names[r["parent_id"]] = (r["capture_id"], get(d, "data", "card", "name"))
    rows = {}
    for r, d in successful(folder, "bili", ["dynamic_page"]):
        for it in _as_list(get(d, "data", "items")):
            if not isinstance(it, dict):
                continue
            m = it.get("modules") or {}
            t = it.get("type")
            rows.setdefault((r["capture_id"], txt(it.get("id_str"))), (
                r["capture_id"], txt(it.get("id_str")), r["parent_id"],
                txt(names.get(r["parent_id"], (None, None))[1]),
                txt(get(m, "module_dynamic", "desc", "text")),
                t.rsplit("_", 1)[-1] if isinstance(t, str) else None, num(get(m, "module_author", "pub_ts")),
                num(get(m, "module_stat", "comment", "count")), num(get(m, "module_stat", "forward", "count")),
                num(get(m, "module_stat", "like", "count")), ms(r["captured_at"])))
    return list(rows.values())


def wb_notes(folder):
    rows = {}
    for r, d in successful(folder, "wb", ["search_page", "creator_feed"]):
        for _, m in wb_cards(d, r["kind"] == "search_page"):
            if not isinstance(m, dict) or m.get("id") is None:
                continue
            epoch, text = wb_time(m.get("created_at"))
            u = m.get("user") or {}
            region = m.get("region_name")
            rows.setdefault((r["capture_id"], txt(m["id"])), (
                r["capture_id"], txt(m["id"]), strip_inline_tags(m.get("text")), epoch, text,
                txt(m.get("attitudes_count")), txt(m.get("comments_count")), txt(m.get("reposts_count")),
                re.sub(r"^发布于\s?", "", region) if isinstance(region, str) else "",
                f"https://m.weibo.cn/detail/{txt(m['id'])}", txt(u.get("id")), txt(u.get("screen_name")),
                txt(u.get("gender")), txt(u.get("profile_url")), txt(u.get("profile_image_url")),
                r["source_keyword"], ms(r["captured_at"])))
    return list(rows.values())


def wb_creators(folder):
    rows = []
    for r, d in successful(folder, "wb", ["creator_profile"]):
        u = get(d, "data", "userInfo")
        if u is None:
            continue
        g = u.get("gender")
        gender = "Female" if g == "f" else ("Male" if g in ("m", "M") else "Unknown")
        src = u.get("source")
        rows.append((r["capture_id"], r["parent_id"], txt(u.get("screen_name")), gender, txt(u.get("avatar_hd")),
                     txt(u.get("description")), src.replace("来自", "") if isinstance(src, str) else "",
                     txt(u.get("follow_count")), txt(u.get("followers_count")), "", ms(r["captured_at"])))
    return rows


def parse_offset_times(folder):
    rows = {}
    for r, d in successful(folder, "wb", ["comment_page"]):
        for c in _as_list(get(d, "data", "data")):
            if not isinstance(c, dict):
                continue
            for x in [c] + [y for y in _as_list(c.get("comments")) if isinstance(y, dict)]:
                if x.get("id") is None:
                    continue
                epoch, text = wb_time(x.get("created_at"))
                rows.setdefault((r["capture_id"], txt(x["id"])),
                                (r["capture_id"], txt(x["id"]), txt(x.get("created_at")), epoch, text))
    return list(rows.values())


def _zhihu_author(o):
    a = o.get("author") or {}
    if a.get("id") is None and isinstance(a.get("member"), dict):
        a = a["member"]
    return a


def zhihu_contents(folder):
    rows = {}
    for r, d in successful(folder, "zhihu", ["search_page", "creator_feed"]):
        if r["kind"] == "search_page":
            objs = [i.get("object") for i in _as_list(d.get("data")) if isinstance(i, dict)
                    and i.get("type") in ("search_result", "zvideo") and i.get("object") is not None]
        else:
            objs = _as_list(d.get("data"))
        for o in objs:
            if not isinstance(o, dict) or o.get("type") not in ("answer", "article", "zvideo") or o.get("id") is None:
                continue
            t, oid = o["type"], txt(o["id"])
            if t == "answer":
                qid = txt(get(o, "question", "id"))
                url = f"https://www.zhihu.com/question/{qid}/answer/{oid}" if qid is not None else None
                title, desc = get(o, "question", "title"), _nonempty(o.get("description")) or o.get("excerpt")
                created, updated, text = o.get("created_time"), o.get("updated_time"), o.get("content")
            elif t == "article":
                qid, url = None, f"https://zhuanlan.zhihu.com/p/{oid}"
                title, desc, text = o.get("title"), o.get("excerpt"), o.get("content")
                created = o.get("created_time") if o.get("created_time") is not None else o.get("created")
                updated = o.get("updated_time") if o.get("updated_time") is not None else o.get("updated")
            else:
                qid, url = None, f"https://www.zhihu.com/zvideo/{oid}"
                title, desc, text = o.get("title"), o.get("description"), o.get("description")
                if isinstance(o.get("video"), dict):
                    created, updated = get(o, "video", "published_at"), get(o, "video", "updated_at")
                else:
                    created = updated = o.get("created_at")
            a = _zhihu_author(o)
            tok = a.get("url_token")
            rows.setdefault((r["capture_id"], oid), (
                r["capture_id"], oid, t, html_text(txt(text)), url, qid, txt(title), html_text(txt(desc)),
                num(created), num(updated), num(o.get("voteup_count")), num(o.get("comment_count")),
                r["source_keyword"], txt(a.get("id")),
                None if tok is None else f"https://www.zhihu.com/people/{txt(tok)}", txt(a.get("name")),
                txt(a.get("avatar_url")), txt(tok)))
    return list(rows.values())


def parse_creator_refs(folder):
    rows = []
    for r in table(folder, "post_refs"):
        if r["entity"] != "creator" or r["platform"] not in ("dy", "xhs", "bili", "ks", "zhihu"):
            continue
        ref, p = r["ref"].strip(), r["platform"]
        url = "://" in ref

        def seg(marker):
            m = re.search(re.escape(marker) + r"([^/?#]+)", ref)
            return m.group(1) if m else None
        if p == "dy":
            cid = ref if ref.startswith("MS4wLjABAAAA") or not url else seg("/user/")
        elif p == "xhs":
            cid = ref if re.fullmatch(r"[0-9a-f]{24}", ref) else seg("/user/profile/")
        elif p == "bili":
            m = re.search(r"space\.(?:bilibili\.com|bili\.example)/([0-9]+)", ref)
            cid = ref if re.fullmatch(r"[0-9]+", ref) else (m.group(1) if m else None)
        elif p == "ks":
            cid = ref if not url else seg("/profile/")
        else:
            s = re.sub(r"[?#].*$", "", ref).rstrip("/").rsplit("/", 1)[-1]
            cid = s or None
        rows.append((r["ref_id"], p, cid if cid else None))
    return rows


def url_params(folder):
    rows = []
    for r in table(folder, "post_refs"):
        ref = r["ref"].strip()
        if "?" not in ref:
            continue
        query = ref.split("?", 1)[1].split("#", 1)[0]
        out = {}
        for part in query.split("&"):
            if "=" not in part:
                continue
            k, v = part.split("=", 1)
            if v == "":
                continue
            out[urllib.parse.unquote_plus(k)] = urllib.parse.unquote_plus(v)
        rows.append((r["ref_id"], out))
    return rows


def upsert_rows(folder):
    writes = defaultdict(list)
    for r, d in successful(folder, "dy", ["detail"]):
        a = d.get("aweme_detail")
        if not isinstance(a, dict) or a.get("aweme_id") is None:
            continue
        s = a.get("statistics") or {}
        writes[txt(a["aweme_id"])].append((r["capture_id"], ms(r["captured_at"]), {
            "user_id": txt(get(a, "author", "uid")), "nickname": txt(get(a, "author", "nickname")),
            "title": txt(a.get("desc")), "desc": txt(a.get("desc")), "create_time": num(a.get("create_time")),
            "liked_count": txt(s.get("digg_count")), "comment_count": txt(s.get("comment_count")),
            "share_count": txt(s.get("share_count")), "ip_location": txt(a.get("ip_label")),
            "source_keyword": r["source_keyword"], "last_modify_ts": ms(r["captured_at"])}))
    cols = ["post_id", "platform", "user_id", "nickname", "title", "desc", "create_time", "liked_count",
            "comment_count", "share_count", "ip_location", "note_url", "source_keyword", "add_ts",
            "last_modify_ts"]
    target = [t for t in table(folder, "note_store") if t["platform"] == "dy"]
    known = {t["post_id"] for t in target}
    out = []
    for t in target:
        row = dict(t)
        if t["post_id"] in writes:
            row.update(max(writes[t["post_id"]], key=lambda w: w[0])[2])
        out.append(tuple(row[c] for c in cols))
    for pid, ws in writes.items():
        if pid in known:
            continue
        row = dict(max(ws, key=lambda w: w[0])[2], post_id=pid, platform="dy", note_url=None,
                   add_ts=min(ws, key=lambda w: w[0])[1])
        out.append(tuple(row[c] for c in cols))
    return out


def upsert_columns(folder):
    writes = defaultdict(list)
    for r, d in successful(folder, "xhs", ["detail"]):
        n = _xhs_card(d)
        if not isinstance(n, dict) or n.get("note_id") is None:
            continue
        title = n.get("title")
        if title in (None, ""):
            title = n.get("desc")[:255] if isinstance(n.get("desc"), str) else None
        ii = n.get("interact_info") or {}
        writes[txt(n["note_id"])].append((r["capture_id"], {
            "user_id": txt(get(n, "user", "user_id")), "nickname": txt(get(n, "user", "nickname")),
            "title": txt(title), "desc": txt(n.get("desc")), "create_time": num(n.get("time")),
            "ip_location": txt(n.get("ip_location")), "source_keyword": r["source_keyword"],
            "add_ts": ms(r["captured_at"])}, {
            "liked_count": txt(ii.get("liked_count")), "comment_count": txt(ii.get("comment_count")),
            "share_count": txt(ii.get("share_count")), "last_modify_ts": ms(r["captured_at"])}))
    cols = ["post_id", "platform", "user_id", "nickname", "title", "desc", "create_time", "liked_count",
            "comment_count", "share_count", "ip_location", "note_url", "source_keyword", "add_ts",
            "last_modify_ts"]
    target = [t for t in table(folder, "note_store") if t["platform"] == "xhs"]
    known = {t["post_id"] for t in target}
    out = []
    for t in target:
        row = dict(t)
        if t["post_id"] in writes:
            row.update(max(writes[t["post_id"]], key=lambda w: w[0])[2])
        out.append(tuple(row[c] for c in cols))
    for pid, ws in writes.items():
        if pid in known:
            continue
        first = min(ws, key=lambda w: w[0])
        row = dict(first[1], **max(ws, key=lambda w: w[0])[2], post_id=pid, platform="xhs", note_url=None)
        out.append(tuple(row[c] for c in cols))
    return out


def upsert_guarded(folder):
    writes = defaultdict(list)
    for r, d in successful(folder, "dy", ["detail"]):
        a = d.get("aweme_detail")
        if not isinstance(a, dict) or a.get("aweme_id") is None:
            continue
        s = a.get("statistics") or {}
        writes[txt(a["aweme_id"])].append((r["capture_id"], ms(r["captured_at"]), {
            "title": txt(a.get("desc")), "desc": txt(a.get("desc")), "liked_count": txt(s.get("digg_count")),
            "last_modify_ts": ms(r["captured_at"])}))
    cols = ["post_id", "platform", "title", "desc", "liked_count", "add_ts", "last_modify_ts"]
    target = [t for t in table(folder, "note_store") if t["platform"] == "dy"]
    known = {t["post_id"] for t in target}
    out = []
    for t in target:
        row = dict(t)
        if t["post_id"] in writes:
            row.update(max(writes[t["post_id"]], key=lambda w: w[0])[2])
        out.append(tuple(row[c] for c in cols))
    for pid, ws in writes.items():
        if pid in known:
            continue
        ws = sorted(ws, key=lambda w: w[0])
        start = next((i for i, w in enumerate(ws) if w[2]["title"] not in (None, "")), None)
        if start is None:
            continue
        row = dict(ws[-1][2], post_id=pid, platform="dy", add_ts=ws[start][1])
        out.append(tuple(row[c] for c in cols))
    return out


def keyword_search(folder, n=20):
    posts = table(folder, "note_store")
    kws = {p["source_keyword"] for p in posts if p["source_keyword"] is not None}
    latest = {}
    for p in posts:
        key = (p["platform"], p["post_id"])
        if key not in latest or p["last_modify_ts"] > latest[key]["last_modify_ts"]:
            latest[key] = p
    rows = []
    for k in kws:
        kl = k.lower()
        hits = []
        for (plat, pid), p in latest.items():
            if kl in (p["title"] or "").lower() or kl in (p["desc"] or "").lower():
                m = re.search(r"[0-9]+", p["liked_count"] or "")
                hits.append((-(int(m.group(0)) if m else 0), plat, pid))
        for i, (neg, plat, pid) in enumerate(sorted(hits)[:n], 1):
            rows.append((k, i, plat, pid, -neg))
    return rows


def media_catalog_store(folder):
    rows = []
    for m in table(folder, "media_files"):
        segs = m["path"].split("/")
        plat = {"xhs": "xhs", "douyin": "dy", "weibo": "wb"}.get(segs[0])
        post = segs[2] if plat in ("xhs", "dy") and len(segs) > 2 else None
        name = segs[-1]
        kind = "image" if name.endswith((".jpg", ".jpeg")) else ("video" if name.endswith(".mp4") else "other")
        rows.append((plat, post, name, kind, len(m["content"]), bytes(m["content"])))
    return rows


def media_manifest(folder):
    rows = {}
    for r, d in successful(folder, ["xhs", "dy"], ["detail"]):
        if r["platform"] == "xhs":
            n = _xhs_card(d)
            if not isinstance(n, dict):
                continue
            files = [(f"{i}.jpg", u) for i, u in enumerate(u for u in _xhs_images(n) if u)]
            files += [(f"{i}.mp4", u) for i, u in enumerate(u for u in _xhs_videos(n) if u)]
            pid = txt(n.get("note_id"))
        else:
            a = d.get("aweme_detail")
            if not isinstance(a, dict):
                continue
            imgs = [i for i in _as_list(a.get("images"))]
            if imgs:
                urls = [(_as_list(i.get("url_list")) or [None])[-1] if isinstance(i, dict) else None for i in imgs]
                files = [(f"{i:03d}.jpeg", u) for i, u in enumerate(u for u in urls if u)]
            else:
                v = a.get("video") or {}
                chosen = next((lst for lst in (_as_list(get(v, k, "url_list")) for k in
                                                ("play_addr_h264", "play_addr_256", "play_addr")) if lst), [])
                files = [("video.mp4", chosen[-1])] if len(chosen) >= 2 and chosen[-1] else []
            pid = txt(a.get("aweme_id"))
        for name, url in files:
            rows.setdefault((r["capture_id"], name), (r["capture_id"], r["platform"], pid, name, txt(url)))
    return list(rows.values())


def jdbc_store_roundtrip_untied(folder):
    """Rows of keys whose largest last_modify_ts is held by one row only."""
    per = defaultdict(list)
    for c in table(folder, "comment_store"):
        per[(c["platform"], c["comment_id"])].append(c)
    cols = ["comment_id", "platform", "post_id", "parent_comment_id", "user_id", "nickname", "content",
            "create_time", "like_count", "sub_comment_count", "ip_location", "add_ts", "last_modify_ts"]
    out = []
    for key, rows in per.items():
        top = max(r["last_modify_ts"] for r in rows)
        best = [r for r in rows if r["last_modify_ts"] == top]
        if len({tuple(r[c] for c in cols) for r in best}) == 1:
            out.append(tuple(best[0][c] for c in cols))
    return out
