"""Plain-Python statements for embedded page state and the jobs built on
it (hydrated hits, long-text expansion), and for document patches."""

from __future__ import annotations

import json
import re

from brute import (_as_list, get, loads, ms, num, strip_inline_tags, successful, table, txt, wb_cards)

STATE = re.compile(r"window\.__INITIAL_STATE__\s*=\s*(.*?)</script>", re.S)
UNDEFINED = re.compile(r"(?<=[:\[,])(\s*)undefined(?=\s*[,}\]])")


def _state(html, undefined_as):
    m = STATE.search(html or "")
    if not m:
        return None
    raw = re.sub(r";?\s*$", "", m.group(1))
    return loads(UNDEFINED.sub(lambda x: x.group(1) + undefined_as, raw))


def _last_segment(url):
    seg = re.sub(r"[?#].*$", "", url or "").rstrip("/").rsplit("/", 1)[-1]
    return seg or None


def _pages(folder, platform, kind):
    return [p for p in table(folder, "page_captures") if p["platform"] == platform and p["kind"] == kind
            and p["status"] == 200]


def xhs_page_notes(folder):
    rows = []
    for p in _pages(folder, "xhs", "note_page"):
        s = _state(p["html"], '""')
        if s is None:
            continue
        dmap = get(s, "note", "noteDetailMap")
        n = get(dmap.get(_last_segment(p["url"])), "note") if isinstance(dmap, dict) else None
        if not isinstance(n, dict):
            continue
        ii = n.get("interactInfo") or {}
        rows.append((p["page_id"], txt(n.get("noteId")), txt(n.get("type")), txt(n.get("title")), txt(n.get("desc")),
                     num(n.get("time")), txt(n.get("ipLocation")), txt(n.get("xsecToken")),
                     txt(get(n, "user", "userId")), txt(get(n, "user", "nickname")), txt(ii.get("likedCount")),
                     txt(ii.get("commentCount"))))
    return rows


def xhs_creators(folder):
    rows = []
    for p in _pages(folder, "xhs", "creator_page"):
        s = _state(p["html"], "null")
        u = get(s, "user", "userPageData") if s is not None else None
        if not isinstance(u, dict):
            continue
        b = u.get("basicInfo") or {}

        def counter(kind):
            last = [i for i in _as_list(u.get("interactions")) if isinstance(i, dict) and i.get("type") == kind]
            return txt(last[-1].get("count")) if last and last[-1].get("count") is not None else "0"
        tags = {}
        for t in _as_list(u.get("tags")):
            if isinstance(t, dict) and t.get("tagType") is not None:
                tags[txt(t["tagType"])] = txt(t.get("name"))
        g = txt(b.get("gender"))
        rows.append((p["page_id"], _last_segment(p["url"]), txt(b.get("nickname")),
                     {"0": "Male", "1": "Female"}.get(g), txt(b.get("images")), txt(b.get("desc")),
                     txt(b.get("ipLocation")), counter("follows"), counter("fans"), counter("interaction"), tags,
                     ms(p["captured_at"])))
    return rows


RENDER = re.compile(r"\$render_data\s*=\s*(\[.*\])\s*\[0\]", re.S)


def wb_statuses(folder):
    out = []
    for p in _pages(folder, "wb", "detail_page"):
        m = RENDER.search(p["html"] or "")
        try:
            data = json.loads(m.group(1)) if m else None
        except ValueError:
            data = None
        s = get(data, 0, "status") if isinstance(data, list) else None
        if isinstance(s, dict):
            out.append((p, s))
    return out


def wb_page_state(folder):
    return [(p["page_id"], txt(s.get("id")), strip_inline_tags(s.get("text")), s.get("isLongText") is True,
             txt(s.get("created_at")), txt(get(s, "user", "id"))) for p, s in wb_statuses(folder)]


INITIAL = re.compile(r'<script[^>]*id="js-initialData"[^>]*>(.*?)</script>', re.S)


def _entities(html):
    m = INITIAL.search(html or "")
    return get(loads(m.group(1)) if m else None, "initialState", "entities")


def zhihu_page_contents(folder):
    rows = []
    for p in _pages(folder, "zhihu", "content_page"):
        e = _entities(p["html"])
        if not isinstance(e, dict):
            continue
        ent = None
        for kind in ("answers", "articles", "zvideos"):
            group = e.get(kind)
            if isinstance(group, dict) and group:
                ent = next(iter(group.values()))
                break
        if not isinstance(ent, dict):
            continue
        a = ent.get("author")
        if isinstance(a, str):
            user = get(e, "users", a) or {}
            token, name = user.get("urlToken"), user.get("name")
        else:
            a = a or {}
            token = a.get("url_token") if a.get("url_token") is not None else a.get("urlToken")
            name = a.get("name")
        title = get(ent, "question", "title") if ent.get("type") == "answer" else ent.get("title")
        vote = ent.get("voteup_count") if ent.get("voteup_count") is not None else ent.get("voteupCount")
        com = ent.get("comment_count") if ent.get("comment_count") is not None else ent.get("commentCount")
        rows.append((p["page_id"], txt(ent.get("id")), txt(ent.get("type")), txt(title), num(vote), num(com),
                     txt(token), txt(name)))
    return rows


def hydrate_hits(folder):
    api = {}
    for r, d in successful(folder, "xhs", ["detail"]):
        items = get(d, "data", "items")
        n = get(items, 0, "note_card") if isinstance(items, list) and items else None
        if isinstance(n, dict) and (r["parent_id"] not in api or r["capture_id"] > api[r["parent_id"]][0]):
            api[r["parent_id"]] = (r["capture_id"], txt(n.get("title")))
    page = {}
    for row in xhs_page_notes(folder):
        pid, nid, title = row[0], row[1], row[3]
        if nid is not None and (nid not in page or pid > page[nid][0]):
            page[nid] = (pid, title)
    rows = []
    for r, d in successful(folder, "xhs", ["search_page"]):
        hits = [i for i in _as_list(get(d, "data", "items")) if isinstance(i, dict) and i.get("model_type") == "note"]
        for pos, h in enumerate(hits):
            nid = txt(h.get("id"))
            if nid in api:
                rows.append((r["capture_id"], pos, nid, r["source_keyword"], txt(h.get("xsec_token")), "api",
                             api[nid][1]))
            elif nid in page:
                rows.append((r["capture_id"], pos, nid, r["source_keyword"], txt(h.get("xsec_token")), "page",
                             page[nid][1]))
    return rows


def expand_long_text(folder):
    full = {}
    for p, s in wb_statuses(folder):
        sid = txt(s.get("id"))
        if sid is not None and (sid not in full or p["page_id"] > full[sid][0]):
            full[sid] = (p["page_id"], s.get("text"))
    rows = {}
    for r, d in successful(folder, "wb", ["search_page", "creator_feed"]):
        for _, m in wb_cards(d, r["kind"] == "search_page"):
            if not isinstance(m, dict) or m.get("id") is None:
                continue
            mid = txt(m["id"])
            expanded = m.get("isLongText") is True and mid in full
            text = full[mid][1] if expanded else m.get("text")
            rows.setdefault((r["capture_id"], mid), (r["capture_id"], mid, expanded, strip_inline_tags(text)))
    return list(rows.values())


def upsert_documents(folder):
    docs = {}
    for row in table(folder, "note_store"):
        if row["platform"] != "xhs":
            continue
        if row["post_id"] not in docs or row["last_modify_ts"] > docs[row["post_id"]][0]:
            docs[row["post_id"]] = (row["last_modify_ts"], {k: str(v) for k, v in row.items() if v is not None})
    fields = {k: dict(v[1]) for k, v in docs.items()}
    patches = []
    for r, d in successful(folder, "xhs", ["detail"]):
        items = get(d, "data", "items")
        n = get(items, 0, "note_card") if isinstance(items, list) and items else None
        if isinstance(n, dict) and n.get("note_id") is not None:
            patches.append((r["capture_id"], txt(n["note_id"]), n))
    for _, key, n in sorted(patches, key=lambda x: x[0]):
        cur = fields.setdefault(key, {})
        for k, v in n.items():
            cur[k] = None if v is None else txt(v)
    return [(k, v) for k, v in fields.items()]
