"""Readers for exported files: JSON lines (with an invalid-line count),
JSON arrays, headed CSV, the dated history of one entity, and media files.

Schemas are always declared by the caller; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.sources.exports import read_jsonl, records

# File names of the export writer: {mode}_{entity}_{yyyy-mm-dd}.{ext}
DATED_NAME = r"([a-z]+)_([a-z_]+?)_(\d{4}-\d{2}-\d{2})\.(jsonl|json|csv)$"


def read_jsonl_records(spark: SparkSession, path: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """Parsed records of JSON-lines files, and per-file counts of invalid
    lines (not blank and not a JSON object). Blank lines are skipped."""
    lines = records(read_jsonl(spark, path))
    rows = lines.where("valid").select("path", "line_no", F.from_json("rec", schema).alias("r")).select(
        "path", "line_no", "r.*")
    invalid = lines.groupBy("path").agg(F.count_if(~F.col("blank") & ~F.col("valid")).alias("invalid"))
    return rows, invalid


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files that each hold one JSON array (a lone object is one row)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headed CSV with quoted newlines; a leading byte-order mark is
    ignored and text such as ``NA`` stays text."""
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


def read_history(spark: SparkSession, root: str, platform_dir: str, entity: str, mode: str | None = None,
                 dates: tuple[str, str] | None = None, fmt: str = "jsonl") -> DataFrame:
    """All dated JSON-lines files of one entity under
    ``{root}/{platform_dir}/{fmt}/``, with ``mode`` and ``file_date``
    taken from the file name; ``dates`` keeps an inclusive day range."""
    lines = read_jsonl(spark, f"{root.rstrip('/')}/{platform_dir}/{fmt}/*_{entity}_*.{fmt}")
    name = F.substring_index(F.col("path"), "/", -1)
    out = lines.withColumns({
        "mode": F.regexp_extract(name, DATED_NAME, 1),
        "file_entity": F.regexp_extract(name, DATED_NAME, 2),
        "file_date": F.try_to_date(F.regexp_extract(name, DATED_NAME, 3), "yyyy-MM-dd"),
    }).where(F.col("file_entity") == entity).drop("file_entity")
    if mode is not None:
        out = out.where(F.col("mode") == mode)
    if dates is not None:
        out = out.where(F.col("file_date").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
    return out


def read_media_files(spark: SparkSession, root: str) -> DataFrame:
    """Captured media bytes as ``(path, modified, length, content)`` with
    paths relative to ``root`` (the shape of the media table)."""
    base = root.rstrip("/") + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = F.regexp_replace(F.col("path"), "^(file:)?" + base.replace(".", r"\."), "")
    return df.select(rel.alias("path"), F.col("modificationTime").alias("modified"), "length", "content")


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose natural key columns are all present and non-empty."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.trim(F.col(k).cast("string")) != "")
    return df.where(cond)
