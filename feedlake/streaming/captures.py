"""Structured Streaming jobs over arriving captures and crawl logs.

Sources are file streams (new Parquet files as they land); every query keeps
its progress in a checkpoint folder so a restart resumes where it stopped.
What a query must remember (keys seen, counts per post) lies in a state store
on disk. Sinks that run ``foreachBatch`` write each micro-batch under its batch
id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlake.functions.text import log_level, trim_ws
from feedlake.operators import dy, unify
from feedlake.session import ship_package
from feedlake.sources.captures import audit_ms, classify


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (schema read once)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = _split_file(spark, path)
    if name is not None:
        # A single file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is a file, else ``(path, None)``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return str(p.getParent().toString()), p.getName()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_completion(spark: SparkSession, query_builder, checkpoint: str):
    """Start a query with an available-now trigger and wait for it. Its state
    is kept on disk, so it may outgrow the memory of the executors."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    q.awaitTermination()
    return q


def _batch_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet. Storage errors surface:
    taking them for a missing table would drop what it holds."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


# ---- log levels ------------------------------------------------------------------------

def log_levels(lines: DataFrame) -> DataFrame:
    """Level of each non-blank log line, first match wins, any case."""
    return (lines.where(F.col("line").isNotNull() & (trim_ws(F.col("line")) != ""))
            .select("run_id", "line_no", "line", log_level(F.col("line")).alias("level")))


def stream_log_levels(spark: SparkSession, logs_path: str, out: str, checkpoint: str) -> DataFrame:
    """Labelled log lines, one per (run_id, line_no). A redelivered line is
    an exact copy, so the first arrival is kept; the keys seen are held in
    the checkpointed state store and survive restarts."""
    lines = file_stream(spark, logs_path).dropDuplicates(["run_id", "line_no"])
    labelled = log_levels(lines)
    run_to_completion(spark, labelled.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


# ---- failures per hour -----------------------------------------------------------------

def stream_crawl_health(spark: SparkSession, captures_path: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Requests, failed ones and captchas per run, platform and hour (UTC).

    Each batch writes the counts of the captures that it brings, and reading
    adds them up. A capture delivered again counts once, and a late one in the
    hour it was captured in. Only the capture ids are kept as state."""
    c = classify(file_stream(spark, captures_path, max_files))
    slim = c.select("capture_id", "run_id", "platform", F.date_trunc("hour", "captured_at").alias("hour"),
                    (~F.col("ok")).alias("failed"), F.col("status").isin(461, 471).alias("captcha")).dropDuplicates(["capture_id"])
    key, counts = ["run_id", "platform", "hour"], ["requests", "failed", "captchas"]

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*key).agg(F.count("*").alias("requests"), F.count_if("failed").alias("failed"), F.count_if("captcha").alias("captchas"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    run_to_completion(spark, slim.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(out).groupBy(*key).agg(*(F.sum(n).alias(n) for n in counts))


# ---- new comment ids ---------------------------------------------------------------------

def dy_comment_records(batch: DataFrame) -> DataFrame:
    """Comments of successful dy comment and reply pages that belong to
    the requested post."""
    c = dy.comment_items(batch)
    it = F.col("it")
    return c.select(it["cid"].alias("comment_id"), it["aweme_id"].alias("post_id"), "capture_id", "pos",
                    it["text"].alias("content"), F.coalesce(it["digg_count"], F.lit("0")).alias("like_count"),
                    audit_ms().alias("at")).where(F.col("comment_id").isNotNull())


def stream_new_records(spark: SparkSession, captures_path: str, history: DataFrame, out: str,
                       checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Emit each dy comment id not in ``history`` once, at its first
    arrival, across restarts.

    The ids of the history enter the query's state in its first batch; later
    batches look up only the ids that they bring. A history that has changed
    by the time of a restart isn't read again.

    An id is new if all its arrivals share the time of one batch and none is of
    the history, whose rows have no capture."""
    seen = f"{out.rstrip('/')}-history"
    if not _batch_exists(spark, f"{seen}/_SUCCESS"):
        history.select("comment_id").distinct().write.mode("overwrite").parquet(seen)
    pages = file_stream(spark, captures_path, max_files).where(
        (F.col("platform") == "dy") & F.col("kind").isin("comment_page", "reply_page"))
    arrivals = dy_comment_records(pages).select("comment_id", "post_id", "capture_id").unionByName(
        file_stream(spark, seen), allowMissingColumns=True).withColumn("batch_time", F.current_timestamp())
    ids = arrivals.groupBy("comment_id").agg(
        F.min_by("post_id", "capture_id").alias("post_id"), F.min("capture_id").alias("first_capture_id"),
        F.bool_or(F.col("capture_id").isNull()).alias("stored"),
        F.min("batch_time").alias("first_time"), F.max("batch_time").alias("last_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where("not stored and first_time = last_time").select("comment_id", "post_id", "first_capture_id")
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    run_to_completion(spark, ids.writeStream.foreachBatch(write).outputMode("update"), checkpoint)
    return spark.read.parquet(out).drop("batch")


# ---- current record per comment ------------------------------------------------------------

#: So many runs of a table are merged into one of the next level.
MERGED = 16


def merged_batch(records: DataFrame) -> DataFrame:
    """One row per comment: the largest capture_id supplies the values, the
    smallest the first-seen time."""
    return merged_runs(records.select("comment_id", "post_id", "content", "like_count", F.col("at").alias("last_modify_ts"),
                                      F.col("capture_id").alias("last_capture"), F.col("at").alias("first_seen_ts"),
                                      F.col("capture_id").alias("first_capture")))


def merged_runs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("comment_id").agg(
        F.max_by(F.struct("post_id", "content", "like_count", "last_modify_ts"), "last_capture").alias("last"),
        F.max("last_capture").alias("last_capture"), F.min_by("first_seen_ts", "first_capture").alias("first_seen_ts"),
        F.min("first_capture").alias("first_capture")).select(
        "comment_id", "last.*", "last_capture", "first_seen_ts", "first_capture")


def _run(table: str, level: int, last: int) -> str:
    """Folder of the ``MERGED ** level`` batches up to batch ``last``."""
    return f"{table}/level={level}/last={last}"


def stream_upsert(spark: SparkSession, captures_path: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Keep the current record per dy comment. Each micro-batch writes its own
    records, merged per comment, as a run of the table. Every ``MERGED`` runs are
    merged into a larger one, and so are those, so a record is rewritten once
    per level and ``current_table`` reads few runs however many batches there
    were. Runs are never changed: until a merged one is complete, readers
    take its parts, and a replayed batch writes the same runs again."""

    def process(batch: DataFrame, batch_id: int) -> None:
        merged_batch(dy_comment_records(batch)).write.mode("overwrite").parquet(_run(table, 0, batch_id))
        level = 1
        while (batch_id + 1) % MERGED ** level == 0:
            parts = [_run(table, level - 1, batch_id - i * MERGED ** (level - 1)) for i in range(MERGED)]
            merged_runs(batch.sparkSession.read.parquet(*parts)).write.mode("overwrite").parquet(_run(table, level, batch_id))
            level += 1

    stream = file_stream(spark, captures_path, max_files).where(
        (F.col("platform") == "dy") & F.col("kind").isin("comment_page", "reply_page"))
    run_to_completion(spark, stream.writeStream.foreachBatch(process), checkpoint)
    return current_table(spark, table)


def current_runs(spark: SparkSession, table: str) -> list[str]:
    """The fewest complete runs that hold all batches of a table."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/level=*/last=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    largest: dict[int, int] = {}
    for f in found or []:
        run = f.getPath().getParent()
        level, last = (int(p.getName().split("=")[1]) for p in (run.getParent(), run))
        largest[last] = max(level, largest.get(last, 0))
    runs, last = [], max(largest, default=-1)
    while last >= 0:
        runs.append(_run(table, largest[last], last))
        last -= MERGED ** largest[last]
    return runs


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current records of a table kept by ``stream_upsert``."""
    return merged_runs(spark.read.parquet(*current_runs(spark, table))).select(
        "comment_id", "post_id", "content", "like_count", "first_seen_ts", "last_modify_ts")


# ---- per-post cap -------------------------------------------------------------------------------

CAP_OUTPUT = "post_id string, rank int, comment_id string"
CAP_STATE = "taken string"


def _cap_fn(n: int):
    def take(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        taken: list[str] = json.loads(state.get[0]) if state.exists else []
        if len(taken) >= n:
            return
        # Of a hot post's many rows, never more than n beside the arriving
        # frame are held.
        first = pd.DataFrame(columns=["comment_id", "capture_id", "pos"])
        for frame in frames:
            new = frame.loc[~frame["comment_id"].isin(taken), list(first.columns)]
            first = (pd.concat([first, new] if len(first) else [new]).sort_values(["capture_id", "pos"])
                     .drop_duplicates("comment_id").head(n - len(taken)))
        out = [(key[0], rank, cid) for rank, cid in enumerate(first["comment_id"], len(taken) + 1)]
        taken += first["comment_id"].tolist()
        state.update((json.dumps(taken),))
        if out:
            yield pd.DataFrame(out, columns=["post_id", "rank", "comment_id"])
    return take


def stream_cap_per_parent(spark: SparkSession, captures_path: str, out: str, checkpoint: str, n: int = 500,
                          max_files: int | None = None) -> DataFrame:
    """Take the first n distinct root comments per post as pages arrive;
    the taken ids (at most n per post) live in the query's state store."""
    ship_package(spark)
    stream = file_stream(spark, captures_path, max_files).where(
        (F.col("platform") == "dy") & (F.col("kind") == "comment_page"))
    roots = dy.comment_items(stream, ["comment_page"]).select(
        F.col("parent_id").alias("post_id"), F.col("it.cid").alias("comment_id"), "capture_id", "pos") \
        .where(F.col("comment_id").isNotNull())
    taken = roots.groupBy("post_id").applyInPandasWithState(
        _cap_fn(n), CAP_OUTPUT, CAP_STATE, "append", GroupStateTimeout.NoTimeout)
    run_to_completion(spark, taken.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


# ---- ingest ---------------------------------------------------------------------------------------

def stream_capture_ingest(spark: SparkSession, captures_path: str, root_out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Normalise each arriving page into unified post, comment and creator
    records and append them to ``entity/platform/dt`` partitions. A capture that
    is delivered again adds nothing, whichever batch brings it."""

    keys = {"post": "post_id", "comment": "comment_id", "creator": "user_id"}
    makers = {"post": unify.all_posts, "comment": unify.all_comments, "creator": unify.all_creators}

    def process(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds three record kinds; read it once.
        batch = batch.persist()
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        for entity, make in makers.items():
            df = make(batch)
            day = (F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit("unknown"))
                   if "created_at" in df.columns else F.lit("unknown"))
            # Each batch owns one folder, so a replayed batch replaces exactly
            # what it wrote before. Rows are range-partitioned on day
            # partition plus record key: consecutive small days share a task
            # and get one file each, while a hot day is cut into several
            # key ranges, one task and one file each. (Hashing a salt into
            # every day instead gives each small day several tiny files.)
            # The task count is explicit so that a small batch is not
            # coalesced into one task opening every partition's file in turn.
            # Range bounds come from a sampling pass, so the records are
            # kept once and both passes read them instead of parsing twice.
            records = df.withColumn("dt", day).persist()
            (records.repartitionByRange(tasks, "platform", "dt", keys[entity])
             .write.mode("overwrite").partitionBy("platform", "dt")
             .parquet(f"{root_out}/{entity}/batch_id={batch_id}"))
            records.unpersist()
        batch.unpersist()

    stream = file_stream(spark, captures_path, max_files)
    run_to_completion(spark, stream.dropDuplicates(["capture_id"]).writeStream.foreachBatch(process), checkpoint)

    def stored(entity: str) -> DataFrame:
        # A kind of record may not have come yet, so its columns are declared.
        # That also keeps days as text: some rows have the day "unknown".
        columns = makers[entity](spark.createDataFrame([], stream.schema)).schema
        columns = columns.add("dt", "string").add("batch_id", "integer")
        path = f"{root_out}/{entity}"
        rows = spark.read.schema(columns).parquet(path) if _batch_exists(spark, path) else spark.createDataFrame([], columns)
        return rows.withColumn("entity", F.lit(entity))

    return unify.union_all([stored(entity) for entity in keys])
