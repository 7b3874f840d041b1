"""Words, threads, audiences and post histories on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake.operators import selection, threads
from feedlake.plans import activity
from feedlake.session import scratch_path

COMMENTS = ("platform string, comment_id string, post_id string, parent_comment_id string, user_id string, "
            "content string, create_time bigint, add_ts bigint, last_modify_ts bigint")
CAPTURES = ("capture_id bigint, platform string, kind string, parent_id string, source_keyword string, status int, "
            "captured_at timestamp, body string")


def comment(cid, content="x", post="p", parent=None, user="u", time=0, modified=1):
    return ("dy", cid, post, parent, user, content, time, 1, modified)


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([("三连", "custom"), ("C++ 语言", "custom"), ("的", "stop"), ("，", "stop")],
                                 "word string, list string")


def test_orders_by_time(spark):
    # Made-up posts and comments; the most liked ones are the oldest.
    posts = spark.createDataFrame([("dy", "p", "露营", "9", 1, 1, "露营"), ("dy", "q", "去露营", "3", 5, 1, None), ("ks", "r", "露营", "1", None, 1, None)],
                                  "platform string, post_id string, title string, liked_count string, create_time bigint, "
                                  "last_modify_ts bigint, source_keyword string").withColumn("desc", F.col("title"))
    ranked = lambda **how: [r.post_id for r in selection.keyword_search(posts, **how).orderBy("rank").collect()]
    assert ranked() == ["p", "q", "r"]
    assert ranked(order="time") == ["q", "p", "r"]
    assert ranked(order="time", platforms=["ks"]) == ["r"]
    comments = spark.createDataFrame([comment(c, time=t) for c, t in (("a", 1), ("b", 3), ("c", 2))], COMMENTS)
    liked = comments.withColumn("like_count", F.when(F.col("comment_id") == "a", "5").otherwise("1"))
    assert [[r.comment_id for r in threads.rank_comments(liked, 2, order).orderBy("rank").collect()] for order in ("likes", "time")] == [["a", "b"], ["b", "c"]]


def test_comment_threads(spark):
    rows = [comment("a", time=10), comment("b", parent="a", time=30), comment("c", parent="a", time=20),
            comment("d", parent="a", time=None), comment("e", parent="0", time=50, modified=1),
            comment("e", "new", parent="e", time=50, modified=2), comment("g", parent="gone", time=40),
            comment("h", parent="", time=None)]
    found = threads.comment_threads(spark.createDataFrame(rows, COMMENTS)).collect()
    assert {(r.comment_id, r.thread_no, r.pos, r.thread_id) for r in found} == {
        ("e", 1, 0, "e"), ("g", 2, 1, "gone"), ("a", 3, 0, "a"), ("c", 3, 1, "a"), ("b", 3, 2, "a"), ("d", 3, 3, "a"),
        ("h", 4, 0, "h")}
    assert [r.content for r in found if r.comment_id == "e"] == ["new"]


def test_audience_overlap(spark):
    folder = scratch_path(spark, "audience-test")
    comments = [comment(str(i), post=p, user=u) for i, (p, u) in enumerate(
        [("p", "x"), ("p", "y"), ("p", "A"), ("p", "x"), ("q", "x"), ("q", "B"), ("q", "z"), ("r", None), ("r", "w")])]
    spark.createDataFrame(comments, COMMENTS).write.parquet(f"{folder}/comment_store.parquet")
    spark.createDataFrame([("dy", "p", "A"), ("dy", "q", "B"), ("dy", "q", "B"), ("dy", "r", "C"), ("dy", "r", None)],
                          "platform string, post_id string, user_id string").write.parquet(f"{folder}/note_store.parquet")
    assert [tuple(r) for r in activity.audience_overlap(spark, folder).collect()] == [("dy", "A", "B", 1, 2, 2, 1 / 3)]


def test_post_growth(spark):
    def detail(capture, day, hour, likes):
        body = {"aweme_detail": {"aweme_id": "1", "statistics": {"digg_count": likes}}}
        return (capture, "dy", "detail", "1", None, 200, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), json.dumps(body))

    folder = scratch_path(spark, "growth-test")
    rows = [detail(1, 5, 1, "1.2万"), detail(2, 1, 3, "10+"), detail(3, 1, 2, "9"), detail(4, 1, 17, "7"), detail(5, 6, 1, "赞")]
    spark.createDataFrame(rows, CAPTURES).write.parquet(f"{folder}/captures.parquet")
    found = sorted(tuple(r)[2:] for r in activity.post_growth(spark, folder).collect())
    assert found == [(dt.date(2024, 1, 1), 10, None), (dt.date(2024, 1, 2), 7, -3), (dt.date(2024, 1, 5), 12000, 11993)]


def test_found_posts_are_skipped_once_in_the_history(spark):
    path = scratch_path(spark, "history-test")
    spark.createDataFrame([("1",)], "post_id string").write.parquet(path)
    hits = spark.createDataFrame([("1", 1, 0), (" 2", 1, 1), ("2", 2, 0), ("", 2, 1)], "post_id string, capture_id bigint, pos int")
    selection.append_history(selection.new_records(hits, spark.read.parquet(path)), path)
    assert sorted(r.post_id for r in spark.read.parquet(path).collect()) == ["1", "2"]
    assert selection.new_records(hits, spark.read.parquet(path)).isEmpty()
