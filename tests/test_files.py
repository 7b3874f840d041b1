"""File sources and sinks: JSON lines with invalid lines, dated history,
media bytes, and round trips through the JSON-lines, CSV and JSON-array
sinks. All files are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlake.operators import bili
from feedlake.plans import captured
from feedlake.sources import buckets, files, sinks

SCHEMA = "comment_id STRING, content STRING, likes BIGINT"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_jsonl_records_and_invalid_lines(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/douyin/jsonl/search_comments_2024-01-02.jsonl",
           '﻿{"comment_id": 7, "content": "a"}\n\n[1]\n5\n{bad\n{"comment_id": "8", "content": "b"}\n')
    rows, invalid = files.read_jsonl_records(spark, f"{d}/douyin/jsonl/*.jsonl", SCHEMA)
    assert sorted((r.line_no, r.comment_id) for r in rows.collect()) == [(1, "7"), (6, "8")]
    assert [r.invalid for r in invalid.collect()] == [3]


def test_history_reads_dated_files_of_one_entity(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/douyin/jsonl/search_comments_2024-01-02.jsonl", '{"a": 1}\n')
    _write(f"{d}/douyin/jsonl/detail_comments_2024-01-09.jsonl", '{"a": 2}\n')
    _write(f"{d}/douyin/jsonl/search_contents_2024-01-02.jsonl", '{"a": 3}\n')
    h = files.read_history(spark, d, "douyin", "comments", dates=("2024-01-01", "2024-01-05"))
    assert [(r.mode, str(r.file_date)) for r in h.collect()] == [("search", "2024-01-02")]


def test_media_bytes(spark):
    d = tempfile.mkdtemp()
    os.makedirs(f"{d}/xhs/images/p1")
    with open(f"{d}/xhs/images/p1/0.jpg", "wb") as f:
        f.write(b"\x00\x01\x02")
    rows = files.read_media_files(spark, d).collect()
    assert [(r.path, r.length, bytes(r.content)) for r in rows] == [("xhs/images/p1/0.jpg", 3, b"\x00\x01\x02")]


ROWS = [("7300000000000012345", '他说"好"\n第二行', None, "dy", "search", "2024-01-02"),
        ("1", "  前后空格  ", 3, "dy", "search", "2024-01-02"),
        ("2", "😀 emoji", 5, "xhs", "detail", "2024-01-03")]
TYPES = "comment_id string, content string, likes bigint, platform string, mode string, dt string"


def test_jsonl_sink_round_trip(spark):
    out = tempfile.mkdtemp() + "/out"
    df = spark.createDataFrame(ROWS, TYPES)
    sinks.write_jsonl(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/**/*.json", recursive=True))
    assert '"likes":null' in text and "他说" in text
    back = spark.read.schema(TYPES).json(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)


def test_csv_sink_round_trip(spark):
    out = tempfile.mkdtemp() + "/out"
    df = spark.createDataFrame(ROWS, TYPES)
    sinks.write_csv(df, out)
    back = files.read_csv_table(spark, f"{out}/*/*/*/*.csv", "comment_id STRING, content STRING, likes BIGINT")
    assert sorted((r.comment_id, r.content, r.likes) for r in back.collect()) == \
        sorted((a, b, c) for a, b, c, *_ in ROWS)


def test_json_array_sink(spark):
    out = tempfile.mkdtemp() + "/out"
    df = spark.createDataFrame(ROWS, TYPES)
    sinks.write_json_array(df, out, order="comment_id")
    arrays = [json.loads(open(p, encoding="utf-8").read()) for p in glob.glob(f"{out}/**/*.txt", recursive=True)]
    got = sorted(r["comment_id"] for a in arrays for r in a)
    assert got == sorted(r[0] for r in ROWS)
    assert all(isinstance(a, list) for a in arrays)


def test_require_keys(spark):
    df = spark.createDataFrame([("1",), ("",), (None,), (" ",)], "k string")
    assert [r.k for r in files.require_keys(df, ["k"]).collect()] == ["1"]


def test_versioned_table(spark):
    base = tempfile.mkdtemp()
    first = sinks.write_version(spark.range(3).withColumn("v", F.lit("a")), base)
    sinks.write_version(spark.range(2).withColumn("v", F.lit("b")), base)
    assert sorted(r.v for r in sinks.read_current(spark, base).collect()) == ["b", "b"]
    assert spark.read.parquet(first).count() == 3


def test_half_written_version_is_not_current(spark, tmp_path):
    base = str(tmp_path / "table")
    assert sinks.versions(spark, base) == []
    sinks.write_version(spark.range(3), base)
    os.makedirs(f"{base}/version=99999999999999999999-broken")
    assert sinks.read_current(spark, base).count() == 3


def test_follow_edges_are_upserted(spark, tiny, tmp_path):
    edge = "up_id string, fan_id string, up_name string, fan_name string"
    stored = spark.createDataFrame([("1", "2", "Ann", "old"), ("1", "3", "Ann", "Cy")], edge)
    new = spark.createDataFrame([("1", "2", None, "Bo"), ("4", "2", "Di", "Bo")], edge)
    assert {tuple(r) for r in bili.upsert_edges(stored, new).collect()} == {
        ("1", "2", "Ann", "Bo"), ("1", "3", "Ann", "Cy"), ("4", "2", "Di", "Bo")}
    first = {tuple(r) for r in captured.run_follow_graph(spark, tiny, str(tmp_path / "edges")).collect()}
    assert first == {tuple(r) for r in captured.run_follow_graph(spark, tiny, str(tmp_path / "edges")).collect()}


def last_wins(rows, new):
    return rows.join(new, "k", "left_anti").unionByName(new.select(*rows.columns))


def test_writes_touch_only_their_buckets(spark, tmp_path):
    base = str(tmp_path / "table")
    buckets.create(spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")), base, ["k"], 16)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{base}/data-*/bucket=*/*.parquet")}
    writes = spark.createDataFrame([(5, "new"), (2000, "new")], "k int, v string")
    touched = buckets.upsert(writes, base, ["k"], last_wins)
    assert 1 <= len(touched) <= 2
    written = {int(p.split("bucket=")[1].split("/")[0]) for p in glob.glob(f"{base}/data-*/bucket=*/*.parquet") if p not in before}
    assert written == set(touched)
    rows = {r.k: r.v for r in buckets.read(spark, base).collect()}
    assert rows == {k: "old" for k in range(1000)} | {5: "new", 2000: "new"} and buckets.read(spark, base).count() == 1001
    assert buckets.upsert(writes.limit(0), base, ["k"], last_wins) == []


def test_failed_and_competing_writes_change_nothing(spark, tmp_path):
    base = str(tmp_path / "table")
    buckets.create(spark.createDataFrame([], "k long, v string"), base, ["k"], 4)
    one = spark.createDataFrame([(1, "a")], "k long, v string")
    assert buckets.read(spark, base).columns == ["k", "v"]

    def overtaken(rows, new):
        buckets.upsert(one, base, ["k"], last_wins)
        return last_wins(rows, new.withColumn("v", F.lit("b")))

    with pytest.raises(RuntimeError, match="another writer"):
        buckets.upsert(one, base, ["k"], overtaken)
    with pytest.raises(ZeroDivisionError):
        buckets.upsert(one, base, ["k"], lambda rows, new: 1 / 0)
    assert [tuple(r) for r in buckets.read(spark, base).collect()] == [(1, "a")]
    # Rows that a merge drops are gone, even if that leaves a bucket empty.
    buckets.upsert(one, base, ["k"], lambda rows, new: rows.join(new, "k", "left_anti"))
    assert buckets.read(spark, base).count() == 0
