"""Jobs without a SQL statement are checked against plain-Python
statements of their results (``brute``) on the regular tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import brute
import brute_more
import brute_pages
import brute_records
from compare import _norm, diff, rows_of_spark
from feedlake.operators import selection as select_ops
from feedlake.plans import captured, selection

CASES = {
    "unwrap_responses": (captured.unwrap_responses, brute.unwrap_responses),
    "search_hits": (captured.search_hits, brute.search_hits),
    "wb_flatten_cards": (captured.wb_flatten_cards, brute.wb_flatten_cards),
    "dy_posts": (captured.dy_posts, brute.dy_posts),
    "dy_comments": (captured.dy_comments, brute.dy_comments),
    "wb_comments": (captured.wb_comments, brute.wb_comments),
    "bili_comments": (captured.bili_comments, brute.bili_comments),
    "ks_comments": (captured.ks_comments, brute.ks_comments),
    "zhihu_comments": (captured.zhihu_comments, brute.zhihu_comments),
    "best_rendition": (captured.best_rendition, brute.best_rendition),
    "trim_page_chain": (selection.trim_page_chain, brute.trim_page_chain),
    "parse_post_refs": (selection.parse_post_refs, brute.parse_post_refs),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, folder, name):
    job, statement = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = Counter(tuple(_norm(v) for v in r) for r in statement(folder))
    assert got == want, diff(got, want)


def _open_record_keys(rows):
    return Counter(tuple("record" if isinstance(v, str) and v.startswith("record:") else v for v in r)
                   for r in rows)


def test_keyword_search_with_short_and_empty_keywords(spark):
    # Made-up posts: one- and two-character keywords, an empty keyword and
    # a keyword that only appears across the title/desc boundary.
    rows = [("dy", "p1", "露营装备清单", "好", "12", 1, "露营"),
            ("dy", "p2", "AB", "cd", "3万", 1, "b"),
            ("dy", "p3", None, "帐篷", None, 1, ""),
            ("dy", "p4", "ab", "cd", "7", 1, "bc"),
            ("xhs", "p5", "露营", None, "9", 1, "营装备")]
    posts = spark.createDataFrame(rows, "platform string, post_id string, title string, desc string, "
                                        "liked_count string, last_modify_ts bigint, source_keyword string")
    found = {(r.keyword, r.post_id) for r in select_ops.keyword_search(posts, n=20).collect()}
    assert found == {("露营", "p1"), ("露营", "p5"), ("营装备", "p1"), ("b", "p2"), ("b", "p4"),
                     *(("", f"p{i}") for i in range(1, 6))}
