"""Streams over several batches, restarts and redelivered captures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlake.session import scratch_path
from feedlake.sources.tables import Tables
from feedlake.streaming import captures as streams


@pytest.fixture()
def arriving(spark, tiny):
    """Captures of dy comment pages, cut into seven files to arrive in turn."""
    pages = Tables(spark, tiny).captures.where("platform = 'dy' AND kind IN ('comment_page', 'reply_page')")
    src = scratch_path(spark, "arriving").removeprefix("file:")
    pages.repartitionByRange(7, "capture_id").write.parquet(src)
    return src, pages


def test_runs_are_merged_and_lose_nothing(spark, arriving, monkeypatch):
    monkeypatch.setattr(streams, "MERGED", 2)
    src, pages = arriving
    table = scratch_path(spark, "runs").removeprefix("file:")
    found = streams.stream_upsert(spark, src, table, f"{table}-progress", max_files=1)
    whole = streams.merged_batch(streams.dy_comment_records(pages)).select(*found.columns)
    assert found.count() > 0 and sorted(found.collect()) == sorted(whole.collect())
    names = lambda: [os.path.relpath(r, table) for r in streams.current_runs(spark, table)]
    assert names() == ["level=0/last=6", "level=1/last=5", "level=2/last=3"]
    # A merged run that was cut short doesn't count; its parts are read.
    os.remove(f"{table}/level=2/last=3/_SUCCESS")
    assert names() == ["level=0/last=6", "level=1/last=5", "level=1/last=3", "level=1/last=1"]
    assert sorted(streams.current_table(spark, table).collect()) == sorted(whole.collect())


def test_new_ids_over_batches(spark, arriving):
    src, pages = arriving
    records = streams.dy_comment_records(pages)
    ids = [r.comment_id for r in records.select("comment_id").distinct().orderBy("comment_id").limit(5).collect()]
    history = spark.createDataFrame([(i,) for i in [*ids, *ids]], "comment_id string")
    out = scratch_path(spark, "new-ids").removeprefix("file:")
    found = streams.stream_new_records(spark, src, history, f"{out}/rows", f"{out}/progress", max_files=1)
    first = records.where(~F.col("comment_id").isin(ids)).groupBy("comment_id").agg(F.min("capture_id").alias("first"))
    assert sorted(found.select("comment_id", "first_capture_id").collect()) == sorted(first.collect())


def test_new_ids_are_told_apart_without_python(spark, arriving, monkeypatch):
    queries, run = [], streams.run_to_completion
    monkeypatch.setattr(streams, "run_to_completion", lambda *a: queries.append(run(*a)))
    out = scratch_path(spark, "native-ids").removeprefix("file:")
    history = spark.createDataFrame([], "comment_id string")
    assert streams.stream_new_records(spark, arriving[0], history, f"{out}/rows", f"{out}/progress").count() > 0
    states = {s["operatorName"] for q in queries for p in q.recentProgress for s in p["stateOperators"]}
    assert states == {"stateStoreSave"}


def test_ingest_without_comments_and_with_repeats(spark, tiny):
    posts = Tables(spark, tiny).captures.where("platform = 'dy' AND kind = 'detail'").limit(4)
    out = scratch_path(spark, "ingest-repeats").removeprefix("file:")
    posts.write.parquet(f"{out}/captures")
    run = lambda: streams.stream_capture_ingest(spark, f"{out}/captures", f"{out}/rows", f"{out}/progress")
    before = run().collect()
    assert before and {r.entity for r in before} == {"post"}
    # The same captures arrive again in a later batch.
    posts.write.mode("append").parquet(f"{out}/captures")
    assert sorted(map(str, run().collect())) == sorted(map(str, before))
