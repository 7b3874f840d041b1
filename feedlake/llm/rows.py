"""Keeping whole input rows beside an operator's own columns.

An operator packs each input row into one struct, works on columns of its
own names, and unpacks the struct at the end. Extra input columns can thus
have any name, the operator's own included.

A document is known by ``doc``: its id together with a hash of its text.
Rows that agree in both are copies and always share one result; a null id or
a null text is a value like any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import scratch_path


def named(column: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col(f"`{column}`")


def document_key(id_col: str, text_col: str) -> Column:
    return F.struct(named(id_col).alias("id"), F.xxhash64(named(text_col)).alias("text_hash"))


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (the whole input row), ``doc`` (its key) and ``text``."""
    return docs.select(F.struct(*map(named, docs.columns)).alias("row"),
                       document_key(id_col, text_col).alias("doc"),
                       named(text_col).alias("text"))


def unpacked(rows: DataFrame) -> DataFrame:
    return rows.select("row.*")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What several later steps read is thus computed once, outlives the
    executors that made it, and has a known size when Spark picks a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
