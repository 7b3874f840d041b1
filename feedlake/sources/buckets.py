"""Stored tables in buckets of their key, so that a batch of writes reads and
rewrites only the buckets it falls into.

A table is a folder with the data of every write and, as its versions, lists of
the files that are current::

    data-<write>/bucket=<n>/*.parquet
    version=<time>-<id>/              one row per bucket, with its folder

Readers take the newest complete list. A write that fails before its list is
complete changes nothing, and earlier lists stay readable for as long as their
data is kept. One writer at a time is expected; one that finds a newer list than
it started from raises an error instead of undoing the other's work."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.session import stored
from feedlake.sources import sinks

#: Buckets of a new table. Choose it so that a bucket is a few hundred MB.
BUCKETS = 64
LIST = "bucket int, folder string, buckets int, schema string"


def bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, base: str) -> tuple[str, dict[int, str], int, StructType]:
    """The newest list: its path, the folder of each bucket, the number of
    buckets and the columns. A list has at most one row per bucket, and one
    more without a folder, which an empty table has too."""
    found = sinks.versions(spark, base)
    if not found:
        raise FileNotFoundError(f"no complete version of a table under {base}")
    rows = spark.read.schema(LIST).parquet(found[-1]).collect()
    folders = {r.bucket: r.folder for r in rows if r.folder}
    return found[-1], folders, rows[0].buckets, StructType.fromJson(json.loads(rows[0].schema))


def _write(rows: DataFrame, base: str, keys: list[str], buckets: int, others: dict[int, str], after: str | None = None) -> None:
    """Write the buckets of ``rows`` and a list of them and the ``others``,
    which have to be those of the newest list, ``after``."""
    spark, folder = rows.sparkSession, f"data-{uuid.uuid4().hex}"
    data = rows.withColumn("bucket", bucket(keys, buckets)).hint("rebalance", "bucket")
    data.write.partitionBy("bucket").parquet(f"{base}/{folder}")
    written = [r.bucket for r in spark.read.schema(data.schema).parquet(f"{base}/{folder}").select("bucket").distinct().collect()]
    folders = others | {n: f"{folder}/bucket={n}" for n in written}
    entries = [(None, None), *sorted(folders.items())]
    schema = rows.schema.json()
    if after and sinks.versions(spark, base)[-1] != after:
        raise RuntimeError(f"another writer changed {base}")
    sinks.write_version(spark.createDataFrame([(*e, buckets, schema) for e in entries], LIST).coalesce(1), base)


def create(rows: DataFrame, base: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Store ``rows`` as a new table, or as all rows of an existing one."""
    _write(rows, base.rstrip("/"), keys, buckets, {})


def read(spark: SparkSession, base: str) -> DataFrame:
    """All rows of a table."""
    _, folders, _, schema = _current(spark, base)
    return _rows(spark, base, list(folders.values()), schema)


def _rows(spark: SparkSession, base: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{base.rstrip('/')}/{f}" for f in folders])


def upsert(writes: DataFrame, base: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Apply ``writes`` to a table and return the buckets they touched.

    ``merge`` takes the stored rows of these buckets and the writes, and returns
    the rows to store in their place. It may add columns; other buckets then
    hold null there."""
    spark, base = writes.sparkSession, base.rstrip("/")
    version, folders, buckets, schema = _current(spark, base)
    # Equal keys share a bucket only if their types are equal too.
    writes = stored(writes.withColumns({k: F.col(k).cast(schema[k].dataType) for k in keys}), "writes")
    touched = sorted(r.bucket for r in writes.select(bucket(keys, buckets).alias("bucket")).distinct().collect())
    if not touched:
        return []
    merged = merge(_rows(spark, base, [folders[n] for n in touched if n in folders], schema), writes)
    _write(merged, base, keys, buckets, {n: f for n, f in folders.items() if n not in touched}, version)
    return touched
