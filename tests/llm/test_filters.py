"""The bitmap of hashes that tasks look up."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm.filters import HashFilter
from feedlake.session import ship_package, stored


def test_filter_is_built_in_parts(spark):
    ship_package(spark)
    hashes = stored(spark.range(2_000_000).select(F.xxhash64("id").alias("hash")), "hashes")
    tracemalloc.start()
    found = HashFilter(hashes, "hash", 4_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * found.bits.nbytes
    own = hashes.toPandas()["hash"].to_numpy()
    assert found.may_hold(own).all()
    slots = np.unique(own.view(np.uint64) & np.uint64(found.size - 1))
    assert np.bitwise_count(found.bits).sum() == len(slots)
