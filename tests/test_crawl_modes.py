"""Detail and creator mode and the page ingests, on hand-made captures. All
pages, names and ids below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlake.operators import threads
from feedlake.plans import crawl
from feedlake.sources import buckets
from tests.test_pages import THREAD

PAGES = "page_id long, platform string, kind string, url string, status int, captured_at timestamp, html string"
CAPTURES = ("capture_id long, run_id long, platform string, mode string, kind string, source_keyword string, parent_id string, "
            "root_id string, page_no int, url string, status int, captured_at timestamp, body string")
REFS = "ref_id long, platform string, entity string, ref string"
NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
PROFILE = """<p class="space"><a href="/home/main?id=tb.1&un=x">x</a></p>
<span class="userinfo_username">{}</span><ul class="new_list"><div class="thread_name"><a href="/p/8003">a</a></div></ul>"""
ANSWER = '<script id="js-initialData" type="text/json">{}</script>'.format(json.dumps({"initialState": {"entities": {
    "answers": {"7": {"id": "7", "type": "answer", "question": {"title": "Q"}, "voteup_count": 3, "author": "u"}}}}}))


def page_table(spark):
    rows = [(1, "tieba", "thread_page", "https://t.example/p/8003?pn=1", 200, THREAD),
            (2, "tieba", "creator_page", "https://t.example/home/main?id=tb.1", 200, PROFILE.format("old")),
            (3, "tieba", "creator_page", "https://t.example/home/main?id=tb.1", 200, PROFILE.format("new")),
            (4, "tieba", "thread_page", "https://t.example/p/9", 200, "<p>gone</p>"),
            (5, "tieba", "search_page", "https://t.example/f", 403, None),
            (6, "zhihu", "content_page", "https://z.example/question/5/answer/7", 200, ANSWER),
            (7, "zhihu", "content_page", "https://z.example/question/5/answer/8", 200, "<p>gone</p>"),
            (8, "wb", "detail_page", "https://w.example/detail/1", 200, None)]
    return spark.createDataFrame([(*r[:5], NOW, r[5]) for r in rows], PAGES)


def test_detail_mode_takes_pages_where_no_response_was_captured(spark):
    refs = spark.createDataFrame([(1, "tieba", "post", "8003"), (2, "zhihu", "post", "https://z.example/question/5/answer/7"),
                                  (3, "wb", "post", "https://w.example/detail/1")], REFS)
    links = spark.createDataFrame([], "short_url string, status int, location string, captured_at timestamp")
    got = crawl.detail_posts(refs, links, spark.createDataFrame([], CAPTURES), page_table(spark)).collect()
    assert {(r.platform, r.post_id, r.title, r.detail) for r in got} == {
        ("tieba", "8003", "帖子_骑行吧_贴吧", "page"), ("zhihu", "7", "Q", "page")}


def test_creator_mode_takes_the_latest_profile(spark):
    none = spark.createDataFrame([], CAPTURES)
    assert [(r.user_id, r.nickname) for r in crawl.creator_profiles(none, page_table(spark)).collect()] == [("tb.1", "new")]
    refs = spark.createDataFrame([(1, "tieba", "creator", "https://t.example/home/main?id=tb.1")], REFS)
    assert [tuple(r) for r in crawl.creator_feeds(refs, none, page_table(spark)).collect()] == [("tieba", "tb.1", "8003", 1)]


def test_modes_store_what_they_found(spark, tiny, tmp_path):
    for run in (crawl.run_search_crawl, crawl.run_detail_crawl, crawl.run_creator_crawl):
        out = str(tmp_path / run.__name__)
        found = run(spark, tiny, out).select("platform", "post_id").distinct()
        stored = buckets.read(spark, f"{out}/note_store")
        assert stored.groupBy("platform", "post_id").count().where("count > 1").count() == 0
        if run is crawl.run_detail_crawl:
            assert found.join(stored, ["platform", "post_id"], "left_anti").count() == 0


def capture(spark, *pages):
    """Captures of (platform, kind, post, body), a second apart."""
    rows = [(i, 1, platform, "detail", kind, None, post, None, 1, "/", 200, NOW + dt.timedelta(seconds=i), json.dumps(body))
            for i, (platform, kind, post, body) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, CAPTURES)


def xhs_note(post, **counts):
    return "xhs", "detail", post, {"success": True, "data": {"items": [{"note_card": {
        "note_id": post, "title": "t", "time": 1714521600000, "user": {"user_id": "u", "nickname": "new name"}, "interact_info": counts}}]}}


def test_posts_keep_counters_and_names_as_given(spark, tiny, tmp_path):
    store = spark.read.parquet(f"{tiny}/note_store.parquet").limit(0)
    old = spark.createDataFrame([("a", "xhs", "old name", "7", "5", 1, 1)], "post_id string, platform string, nickname string, "
                                "liked_count string, comment_count string, add_ts long, last_modify_ts long")
    store = store.unionByName(old, allowMissingColumns=True)
    posts = crawl.unified_posts_with_order(capture(spark, xhs_note("a", liked_count="1.2万"), xhs_note("b", liked_count="10+")))
    crawl.store_posts(store, posts, str(tmp_path))
    got = buckets.read(spark, f"{tmp_path}/note_store").orderBy("post_id")
    assert [tuple(r) for r in got.select("post_id", "nickname", "liked_count", "comment_count", "create_time").collect()] == [
        ("a", "new name", "1.2万", "5", 1714521600000), ("b", "new name", "10+", None, 1714521600000)]


def xhs_comment(cid, parent=None, **fields):
    return {"id": cid, "note_id": "a", "content": cid, "create_time": 1714521600000, "user_info": {"user_id": "u", "nickname": "n" + cid},
            "target_comment": parent and {"id": parent}, **fields}


def test_comments_keep_counters_and_replies_to_replies(spark, tiny):
    page = [xhs_comment("r", like_count="1.2万", sub_comment_count="3"), xhs_comment("s1", "r"), xhs_comment("s2", "s1"), xhs_comment("s3", "s2"),
            xhs_comment("s4", "s3"), xhs_comment("lost", "unseen"), xhs_comment("x", "y"), xhs_comment("y", "x")]
    captures = capture(spark, ("xhs", "comment_page", "a", {"success": True, "data": {"comments": page}}))
    posts = spark.createDataFrame([("xhs", "a")], "platform string, post_id string")
    store = spark.read.parquet(f"{tiny}/comment_store.parquet").limit(0).unionByName(spark.createDataFrame(
        [("s1", "xhs", "old", "4", 1, 1)], "comment_id string, platform string, nickname string, like_count string, add_ts long, last_modify_ts long"),
        allowMissingColumns=True)
    got = crawl.store_comments(store, crawl.collected_comments(captures, posts)).orderBy("comment_id")
    assert [tuple(r) for r in got.select("comment_id", "nickname", "like_count", "sub_comment_count").collect()] == [
        ("r", "nr", "1.2万", "3"), ("s1", "ns1", "4", None), ("s2", "ns2", None, None), ("s3", "ns3", None, None), ("s4", "ns4", None, None)]


def test_comment_crawl_keeps_its_table_current(spark, tiny, tmp_path):
    expected = {tuple(r) for r in crawl.comment_crawl_store(spark, tiny).collect()}
    for _ in range(2):
        crawl.run_comment_crawl(spark, tiny, str(tmp_path))
        assert {tuple(r) for r in buckets.read(spark, f"{tmp_path}/comment_store").collect()} == expected


def test_pages_without_an_offset_do_not_end_a_chain(spark):
    links = [None, "/x?limit=5", "/x?offset=1", "/x?offset=2", "/x?offset=2", "/x?offset=3"]
    rows = [(i, 1, "zhihu", "detail", "comment_page", None, "p", None, i, "/", 200, NOW,
             json.dumps({"data": [{"id": i}], "paging": {"is_end": False, "next": link}})) for i, link in enumerate(links, 1)]
    got = threads.trim_page_chain(spark.createDataFrame(rows, CAPTURES))
    assert sorted(r.page_no for r in got.collect()) == [1, 2, 3, 4]
