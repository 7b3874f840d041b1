"""Captured API responses: success rules, parsing and item extraction.

A capture row is one HTTP response (``body`` is the platform's own JSON
envelope). Every job here starts with a filter on ``platform``/``kind``/
``status`` that Catalyst pushes into the Parquet scan, then parses ``body``
once with an explicit schema (``from_json``), never by inference.

Redelivered captures are identical rows with the same ``capture_id``; jobs
drop the copies on their own output key, after projection, so the wide
``body`` column is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.values import has_key, is_json_object

PLATFORMS = ["xhs", "dy", "ks", "bili", "wb", "zhihu"]


def platform_rule(platform: Column, body: Column) -> Column:
    """True when the platform's own envelope reports success."""
    return (F.when(platform == "xhs", F.get_json_object(body, "$.success") == "true")
            .when(platform == "bili", F.get_json_object(body, "$.code") == "0")
            .when(platform == "wb", F.get_json_object(body, "$.ok") == "1")
            .when(platform == "ks", F.get_json_object(body, "$.errors").isNull())
            .when(platform == "zhihu", ~has_key(body, "error"))
            .otherwise(F.lit(True)))


def rejection_reason(platform: Column, status: Column, body: Column) -> Column:
    """``status``, ``not_json`` or ``platform``; null for a success.
    A zhihu 404 is an empty success."""
    zhihu_empty = (platform == "zhihu") & (status == 404)
    return (F.when(zhihu_empty, F.lit(None).cast("string"))
            .when(status != 200, "status")
            .when(~is_json_object(body), "not_json")
            .when(~F.coalesce(platform_rule(platform, body), F.lit(False)), "platform"))


def classify(captures: DataFrame) -> DataFrame:
    """Add ``reason`` and ``ok`` to every capture."""
    reason = rejection_reason(F.col("platform"), F.col("status"), F.col("body"))
    return captures.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def successful(captures: DataFrame, platform: str | list[str] | None = None,
               kinds: list[str] | None = None) -> DataFrame:
    """Captures with status 200, a JSON-object body and a successful
    envelope, optionally restricted to platforms and kinds (pushed down)."""
    c = captures
    if platform is not None:
        plats = [platform] if isinstance(platform, str) else platform
        c = c.where(F.col("platform").isin(*plats))
    if kinds is not None:
        c = c.where(F.col("kind").isin(*kinds))
    c = c.where(F.col("status") == 200)
    return c.where(is_json_object(F.col("body"))
                   & F.coalesce(platform_rule(F.col("platform"), F.col("body")), F.lit(False)))


def parsed(captures: DataFrame, schema: str, name: str = "p") -> DataFrame:
    """Parse ``body`` once with an explicit DDL schema."""
    return captures.withColumn(name, F.from_json(F.col("body"), schema))


def explode_items(df: DataFrame, items: Column, name: str = "it") -> DataFrame:
    """One row per array element with its position ``pos`` (from 0).

    The outer form is used so the optimizer does not infer a "non-empty
    array" filter from the generator and push a second parse of the body
    below a repartition; empty arrays are dropped right after."""
    return (df.select("*", F.posexplode_outer(items).alias("pos", name))
            .where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int")))


def audit_ms(col: str = "captured_at") -> Column:
    """Epoch milliseconds of the capture time (audit columns)."""
    return F.unix_millis(F.col(col))
