"""A set of hashes as a bitmap of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, MOST = 1 << 20, 1 << 28
#: Neighbouring 64-bit words of the bitmap that are kept together.
PAGE = 1 << 14


def _paged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the bitmap in their order, packed: the first, how far each is
    from it, and their bits."""
    for batch in batches:
        word, bits = (batch.column(c).to_numpy() for c in ("word", "bits"))
        page = word // PAGE
        edges = [0, *(np.flatnonzero(np.diff(page)) + 1).tolist(), len(word)] if len(word) else [0]
        spans = list(zip(edges, edges[1:]))
        yield pa.RecordBatch.from_arrays([
            pa.array([word[s] for s, _ in spans], pa.int32()),
            pa.array([(word[s:e] - word[s]).astype(np.uint16).tobytes() for s, e in spans], pa.binary()),
            pa.array([bits[s:e].tobytes() for s, e in spans], pa.binary())], names=["first", "words", "bits"])


class HashFilter:
    """Tells which hashes can't be among those of a table.

    The bitmap has 16 bits or more for each hash, up to 32 MB. Beyond that it
    lets more of the other hashes through, but never misses one of its own."""

    def __init__(self, hashes: DataFrame, column: str, count: int):
        self.size = min(max(LEAST, 1 << (16 * count).bit_length()), MOST)
        slot = F.pmod(F.col(column), F.lit(self.size))
        words = hashes.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("bits"))
        pages = (words.repartition(F.floor(F.col("word") / PAGE)).sortWithinPartitions("word")
                 .mapInArrow(_paged, "first int, words binary, bits binary"))
        self.bits = np.zeros(self.size // 64, dtype=np.uint64)
        # One partition at a time, so that little beside the bitmap is held here.
        for page in pages.toLocalIterator():
            self.bits[np.frombuffer(page.words, dtype=np.uint16) + np.int64(page.first)] = np.frombuffer(page.bits, dtype=np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) & np.uint64(self.size - 1)
        return self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1
