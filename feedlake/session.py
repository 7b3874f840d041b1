"""Session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (inputs carry explicit
# zones), adaptive execution for skewed keys and small-table joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML pages travel to Python workers in Arrow batches; keep a batch of
    # large pages well inside a worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every DataFrame call costs several
    # JVM round trips per call; the per-platform normalisers make thousands
    # of calls, so this is a large share of the planning time of a job (and
    # of every streaming micro-batch).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[8]", app: str = "feedlake",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (local runs and tests) does this pick a fresh local folder and record it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="feedlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor
    (needed by the ``mapInPandas`` and ``applyInPandasWithState`` steps).

    Nothing is done when the package already travels with the application
    (``--py-files``). Otherwise the archive is built once per session and
    written under the shared folder, from where Spark hands it to every
    executor."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    shipped = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "feedlake" in shipped:
        _SHIPPED.add(app)
        return
    import io
    import os
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    archive = f"{scratch_path(spark, 'pkg')}/feedlake.zip"
    _write_bytes(spark, archive, buf.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file to ``path``: directly for a local folder, through
    the Hadoop file system of the session for a storage URI."""
    import os
    from urllib.parse import urlparse
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        local = urlparse(path).path if scheme else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as out:
            out.write(data)
        return
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What several later steps read is thus computed once, outlives the
    executors that made it, and has a known size when Spark picks a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def many_rows(df: DataFrame) -> DataFrame:
    """``df``, never to be sent whole to every executor for a join.

    Spark guesses the size of rows that ``explode``, ``inline`` or a Python
    function makes from what they are made of, and that of a stored table from
    its compressed files. Where one row becomes many, or a table has a row for
    each document, it can take for small what fills the driver's memory."""
    return df.hint("merge")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage so a lost executor does not
    force recomputation of the whole upstream plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
