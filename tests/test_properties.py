"""Properties of the jobs: plans stay in the JVM where they should, results
do not depend on the number of shuffle partitions, upserts and merges are
idempotent, and streams equal batch results across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from feedlake.operators import merge
from feedlake.plans import captured, curation, selection, stored_comments, stored_posts
from feedlake.sources.tables import Tables
from feedlake.streaming import captures as streams

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [stored_comments.clean_report, stored_comments.tag_ads, captured.dy_comments,
                                 captured.xhs_notes, selection.thread_budget,
                                 curation.region_advert_summary, stored_posts.upsert_rows])
def test_jobs_stay_in_the_jvm(spark, sf, job):
    plan = physical(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [stored_posts.rank_comments, captured.cap_per_parent, stored_posts.keyword_search])
def test_top_k_is_limited_before_the_shuffle(spark, sf, job):
    assert "WindowGroupLimit" in physical(job(spark, sf))


def test_scans_read_only_needed_columns(spark, sf):
    plan = physical(stored_comments.attach_region(spark, sf))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "comment_store" in line)
    assert "content" not in scan and "ip_location" in scan


def test_filters_reach_the_scan(spark, sf):
    plan = physical(captured.dy_comments(spark, sf))
    assert "PushedFilters: [IsNotNull(platform), IsNotNull(status), EqualTo(platform,dy)" in plan


@pytest.mark.parametrize("job", [selection.owner_feed, selection.attach_replies,
                                 stored_comments.dedupe_content])
def test_results_do_not_depend_on_partition_count(spark, sf, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(job(spark, sf))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(job(spark, sf))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_upsert_twice_changes_nothing(spark, sf):
    t = Tables(spark, sf)
    target = t.note_store.where(F.col("platform") == "dy")
    writes = merge.dy_detail_writes(t.captures)
    once = merge.upsert_rows(target, writes, merge.DY_SUPPLIED, platform="dy")
    twice = merge.upsert_rows(once, writes, merge.DY_SUPPLIED, platform="dy")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_new_ids_stream_survives_restart(spark, sf):
    src = tempfile.mkdtemp(prefix="stream-src-")
    caps = spark.read.parquet(os.path.join(sf, "captures.parquet"))
    cut = caps.approxQuantile("capture_id", [0.5], 0.0)[0]
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = os.path.join(out, "ckpt")
    history = Tables(spark, sf).comment_store.where(F.col("platform") == "dy")
    caps.where(F.col("capture_id") <= cut).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "a"))
    first = streams.stream_new_records(spark, os.path.join(src, "a"), history, os.path.join(out, "rows"), ckpt)
    n_first = first.count()
    # The second half arrives after a restart of the query.
    caps.where(F.col("capture_id") > cut).coalesce(1).write.mode("append").parquet(os.path.join(src, "a"))
    both = streams.stream_new_records(spark, os.path.join(src, "a"), history, os.path.join(out, "rows"), ckpt)
    rows = both.collect()
    assert len(rows) >= n_first
    assert len({r.comment_id for r in rows}) == len(rows)
    batch = selection_new_ids(spark, sf)
    assert {r.comment_id for r in rows} == batch


def test_log_stream_keeps_one_row_per_line_across_restart(spark):
    src = tempfile.mkdtemp(prefix="log-src-")
    out = tempfile.mkdtemp(prefix="log-out-")
    ckpt = os.path.join(out, "ckpt")
    schema = "run_id bigint, line_no bigint, logged_at timestamp, line string"
    first = [(1, 1, None, "[ERROR] request failed"), (1, 2, None, "爬取完成"), (1, 3, None, "   "),
             (1, 2, None, "爬取完成"), (2, 1, None, "debug: page 3"), (2, 2, None, "Warn: proxy slow")]
    # The second file repeats lines already delivered and adds new ones.
    second = [(1, 1, None, "[ERROR] request failed"), (2, 2, None, "Warn: proxy slow"), (2, 3, None, "done")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    streams.stream_log_levels(spark, src, os.path.join(out, "rows"), ckpt)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    rows = streams.stream_log_levels(spark, src, os.path.join(out, "rows"), ckpt).collect()
    got = sorted((r.run_id, r.line_no, r.level) for r in rows)
    assert got == [(1, 1, "error"), (1, 2, "success"), (2, 1, "debug"), (2, 2, "warning"), (2, 3, "info")]


def selection_new_ids(spark, sf) -> set[str]:
    recs = streams.dy_comment_records(Tables(spark, sf).captures)
    hist = Tables(spark, sf).comment_store.where(F.col("platform") == "dy").select("comment_id")
    return {r.comment_id for r in recs.select("comment_id").distinct().join(hist, "comment_id", "left_anti").collect()}
