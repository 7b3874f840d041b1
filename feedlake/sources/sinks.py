"""Sinks for records: JSON lines, CSV and JSON-array files partitioned by
platform, mode and day, and versioned table replacement."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per JSON-array file; each array is built by one task, so this bounds
# the size of the group collected for a file.
ARRAY_SHARD_ROWS = 10_000


def _with_day(df: DataFrame, ts: str | None) -> DataFrame:
    if "dt" in df.columns:
        return df
    day = F.date_format(F.col(ts), "yyyy-MM-dd") if ts else F.lit(None)
    return df.withColumn("dt", F.coalesce(day, F.lit("unknown")))


def write_jsonl(df: DataFrame, out: str, ts: str | None = None,
                partition: tuple[str, ...] = ("platform", "mode", "dt")) -> None:
    """Append JSON lines under ``platform=/mode=/dt=``; non-ASCII stays
    unescaped and null fields are written."""
    d = _with_day(df, ts)
    keys = [p for p in partition if p in d.columns]
    (_rebalanced(d, keys).write.mode("append").option("ignoreNullFields", "false")
     .partitionBy(*keys).json(out))


def _rebalanced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows by output partition so each gets few files; adaptive
    execution splits a hot partition and merges small ones."""
    return df.hint("rebalance", *keys) if keys else df


def write_csv(df: DataFrame, out: str, ts: str | None = None,
              partition: tuple[str, ...] = ("platform", "mode", "dt")) -> None:
    """Append headed CSV files (one header per file), quotes escaped by
    doubling, white space kept."""
    d = _with_day(df, ts)
    keys = [p for p in partition if p in d.columns]
    (_rebalanced(d, keys).write.mode("append").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .partitionBy(*keys).csv(out))


def write_json_array(df: DataFrame, out: str, order: str, ts: str | None = None) -> None:
    """Each output file holds one JSON array of at most ``ARRAY_SHARD_ROWS``
    records; new shards are appended, existing files are never rewritten."""
    d = _with_day(df, ts)
    keys = [c for c in ("platform", "mode", "dt") if c in d.columns]
    # Consecutive ids within an input partition: chunks of at most
    # ARRAY_SHARD_ROWS rows, never a whole day in one group.
    shard = F.floor(F.monotonically_increasing_id() / ARRAY_SHARD_ROWS)
    rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    arrays = (d.withColumn("_shard", shard).withColumn("_rec", rec)
              .groupBy(*keys, "_shard").agg(F.sort_array(F.collect_list(F.struct(F.col(order), "_rec"))).alias("r"))
              .select(*keys, "_shard", F.concat(F.lit("["), F.array_join(F.transform("r", lambda x: x["_rec"]), ","),
                                                F.lit("]")).alias("value")))
    arrays.write.mode("append").partitionBy(*keys, "_shard").text(out)


def write_version(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version folder of a table and return it. Readers
    see it once it is complete; until then, and after a failed write, the
    version before stays the current one."""
    path = f"{base.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def versions(spark: SparkSession, base: str) -> list[str]:
    """The complete versions of a table, oldest first; none if there is no
    table yet."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version of a table."""
    found = versions(spark, base)
    if not found:
        raise FileNotFoundError(f"no complete version of a table under {base}")
    return spark.read.parquet(found[-1])
