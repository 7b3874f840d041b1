"""Streaming jobs run over the stored tables as file streams.

Each job runs its stream to completion (available-now trigger) with its
checkpoint and output under the session's shared folder, then returns the
output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import scratch_path
from feedlake.sources.tables import Tables
from feedlake.streaming import captures as streams


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_log_levels(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "log-levels")
    return streams.stream_log_levels(spark, _path(root, "run_logs"), f"{base}/out", f"{base}/ckpt")


def stream_new_records(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "new-comments")
    history = Tables(spark, root).comment_store.where(F.col("platform") == "dy")
    return streams.stream_new_records(spark, _path(root, "captures"), history, f"{base}/out", f"{base}/ckpt")


def stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "current-comments")
    return streams.stream_upsert(spark, _path(root, "captures"), f"{base}/table", f"{base}/ckpt")


def stream_cap_per_parent(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "capped-roots")
    return streams.stream_cap_per_parent(spark, _path(root, "captures"), f"{base}/out", f"{base}/ckpt", n=500)


def stream_capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "ingest")
    return streams.stream_capture_ingest(spark, _path(root, "captures"), f"{base}/out", f"{base}/ckpt")


def stream_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "crawl-health")
    return streams.stream_crawl_health(spark, _path(root, "captures"), f"{base}/out", f"{base}/ckpt")
