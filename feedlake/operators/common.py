"""Shared building blocks: distributed ordinals and choices per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal(df: DataFrame, order: list[Column | str], chunk_cols: list[Column | str],
            name: str = "ord", partition: list[str] = ()) -> DataFrame:
    """Number rows 1..N in ``order`` (per ``partition`` when given) without
    sorting a whole partition in one task.

    Rows are grouped into chunks (``chunk_cols``, which must be monotone in
    ``order``, such as a page or a block of line numbers); the chunk sizes
    are aggregated, a running offset is computed over that much smaller
    chunk table, and each row gets its chunk's offset plus its position
    inside the chunk. A hot key is thereby spread over its chunks."""
    keyed = df.withColumns({f"_c{i}": (F.col(c) if isinstance(c, str) else c)
                            for i, c in enumerate(chunk_cols)})
    ckeys = [f"_c{i}" for i in range(len(chunk_cols))]
    part = list(partition)
    counts = keyed.groupBy(*part, *ckeys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*part) if part else Window.partitionBy()
    offsets = (counts.withColumn("_off", F.sum("_n").over(
        w.orderBy(*ckeys).rowsBetween(Window.unboundedPreceding, -1)))
        .fillna(0, ["_off"]).drop("_n"))
    offsets = offsets.select(*[F.col(k).alias(f"_o{k}") for k in part + ckeys], "_off")
    cond = [keyed[k].eqNullSafe(offsets[f"_o{k}"]) for k in part + ckeys]
    within = Window.partitionBy(*part, *ckeys).orderBy(*order)
    # Each row has its chunk. A left join never sends the rows to all executors, only their chunks.
    return (keyed.join(offsets, cond, "left")
            .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_off", *ckeys, *[f"_o{k}" for k in part + ckeys]))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one largest in ``order`` (map-side combined
    ``max_by`` rather than a sorted window, so a hot key is pre-aggregated
    before the shuffle)."""
    cols = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_r")).select(*keys, "_r.*")


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_r")).select(*keys, "_r.*")


def rows_at_min(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the smallest ``col`` of their key group.

    The minimum is a map-side combined aggregate and the rows are matched
    back on the keys plus ``col`` itself, so a hot key is neither sorted
    nor gathered in one task."""
    mins = df.groupBy(*keys).agg(F.min(col).alias("_m"))
    mins = mins.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], "_m")
    cond = [df[k].eqNullSafe(mins[f"_g{i}"]) for i, k in enumerate(keys)] + [df[col] == mins["_m"]]
    return df.join(mins, cond, "left_semi")
