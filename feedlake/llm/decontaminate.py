"""Search for benchmark passages in documents, small edits included.

By the q-gram lemma, a passage of n characters with at most k edits still
shares n - q + 1 - k * q runs of q characters with the original, all in a
narrow band of diagonals (place in the document less place in the passage).
Shared runs are counted in overlapping bands; bands that reach the bound are
aligned with the passage.

Runs that recur within one passage, as in a row of equal letters, would match
almost everywhere. They are left out of the counts, and the bound is lowered by
their number. Passages whose bound this uses up are searched for in the whole
stretch of a document that holds runs of theirs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedlake.llm.edits import banded_match, best_match, match_start
from feedlake.llm.rows import document_key, named, packed, stored, unpacked
from feedlake.session import ship_package

GRAM = 8
#: Characters of benchmark text that are searched for in one pass.
BLOCK_CHARS = 1_000_000
#: Runs that occur more often in one passage don't tell places apart.
RECURS = 8
#: Shared runs that are listed at once.
LISTED = 1 << 21


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of the 8 characters from each place on."""
    h = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-step] * np.uint64(factor) + h[step:] if len(h) > step else h[:0]
    return h * np.uint64(0xD6E8FEB86659FD93)


class Passages:
    """Index of the runs of characters in a block of passages."""

    def __init__(self, texts: list[str], max_edits: float):
        self.texts = texts
        self.edits = np.array([int(max_edits * len(t)) for t in texts], dtype=np.int64)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        shared = sizes - GRAM + 1 - self.edits * GRAM
        grams = [gram_hashes(t) for t in texts]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.lexsort((place, item, every))
        item, place, every = item[order], place[order], every[order]
        new = np.concatenate(([True], (every[1:] != every[:-1]) | (item[1:] != item[:-1])))[:len(every)]
        group = np.cumsum(new) - 1
        recurs = np.bincount(group)[group] > RECURS
        self.bound = shared - np.bincount(item[recurs], minlength=len(texts))
        self.unbounded = {i: (int(shared[i]), np.unique(grams[i])) for i in np.flatnonzero(self.bound <= 0).tolist()}
        indexed = ~recurs & (self.bound[item] > 0)
        self.least = self.bound[self.bound > 0].min(initial=1 << 40)
        self.longest = int(sizes.max())
        self.item, self.place = item[indexed], place[indexed]
        self.grams, self.first, self.count = np.unique(every[indexed], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(12, int(len(every) * 16).bit_length()))
        self.seen = np.zeros(1 << 64 - int(self.shift), dtype=bool)
        self.seen[self.grams >> self.shift] = True

    def _bands(self, grams: np.ndarray, low: int) -> np.ndarray:
        """Passages and bands that share enough runs with a text, each as one
        number: passage * 2 * low + band + low."""
        at = np.flatnonzero(self.seen[grams >> self.shift])
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        right = self.grams[known] == grams[at]
        at, known = at[right], known[right]
        if len(at) < self.least:
            return at[:0]
        count = self.count[known]
        total = np.cumsum(count)
        cuts = np.searchsorted(total, np.arange(LISTED, total[-1], LISTED))
        codes, hits = [], []
        for a, k, c in zip(np.split(at, cuts), np.split(known, cuts), np.split(count, cuts)):
            entry = np.repeat(self.first[k] - np.cumsum(c) + c, c) + np.arange(c.sum())
            item = self.item[entry]
            band = (np.repeat(a, c) - self.place[entry]) // (self.edits[item] + 1)
            code, n = np.unique(item * (2 * low) + band + low, return_counts=True)
            codes.append(code)
            hits.append(n)
        code, place = np.unique(np.concatenate(codes), return_inverse=True)
        hits = np.bincount(place, np.concatenate(hits)).astype(np.int64)
        # Bands of one width side by side; two neighbours form an overlapping
        # band that holds every match with so few edits.
        follows = code[1:] == code[:-1] + 1
        total = hits + np.append(np.where(follows, hits[1:], 0), 0)
        return code[total >= self.bound[code // (2 * low)]]

    def search(self, text: str) -> list[dict]:
        """The best place of each passage in ``text``: fewest edits first, then
        the first to end."""
        grams = gram_hashes(text)
        low = len(text) + self.longest + 2
        found: dict[int, tuple[int, int]] = {}
        bands = self._bands(grams, low)
        # Neighbours are aligned together, with the band on either side, where
        # a match may lie in part without sharing a run there.
        for c in np.split(bands, np.flatnonzero(np.diff(bands) > 1) + 1) if len(bands) else ():
            i, band = int(c[0]) // (2 * low), int(c[0]) % (2 * low) - low
            if i in found and found[i][0] == 0:
                continue
            k = int(self.edits[i])
            match = banded_match(self.texts[i], text, (band - 1) * (k + 1), (len(c) + 2) * (k + 1), k)
            if match and (i not in found or match < found[i]):
                found[i] = match
        for i, (shared, own) in self.unbounded.items():
            at = np.flatnonzero(np.isin(grams, own))
            if len(at) >= shared:
                reach = len(self.texts[i]) + int(self.edits[i]) + GRAM
                first, last = (max(0, int(at[0]) - reach), int(at[-1]) + reach) if shared > 0 else (0, len(text))
                edits, end = best_match(self.texts[i], text[first:last])
                if edits <= self.edits[i]:
                    found[i] = edits, first + end
        return [{"item": i, "start": match_start(self.texts[i], text, end, edits), "end": end, "edits": edits}
                for i, (edits, end) in found.items()]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, min_chars: int) -> Iterator[list[tuple]]:
    """Passages in blocks of bounded size, so that neither the driver nor a
    worker ever holds a large benchmark whole."""
    block, size = [], 0
    rows = benchmark.where(named(text_col).isNotNull()).select(named(id_col).alias("id"), named(text_col).alias("text"))
    for row in rows.distinct().toLocalIterator():
        text = normal(row.text)
        if len(text) >= min_chars:
            block.append((row.id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(shared):
    @F.pandas_udf("array<struct<item:int,start:int,end:int,edits:int>>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = shared.value
        for batch in texts:
            yield pd.Series([passages.search(normal(t)) for t in batch], dtype=object)

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1,
                       min_chars: int = 40) -> DataFrame:
    """Documents that contain a benchmark passage: ``doc`` (id and text
    hash), ``item``, ``start`` and ``end`` of the best place in the normal
    form of the document (lower case, single spaces), and its ``edits``.

    At most ``max_edits`` edits per character of the passage are allowed.
    Passages under ``min_chars`` characters identify nothing and are passed
    over, as are null ones. Each block of passages takes one pass over the
    documents. Repeated rows share their results."""
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    item_type = benchmark.select(named(item_col)).schema[0].dataType
    names_type = StructType([StructField("number", IntegerType()), StructField("item", item_type)])
    keyed = docs.select(document_key(id_col, text_col).alias("doc"), named(text_col).alias("text"))
    found = None
    for block in _blocks(benchmark, item_col, item_text_col, min_chars):
        shared = spark.sparkContext.broadcast(Passages([t for _, t in block], max_edits))

        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], names_type)
        hits = keyed.select("doc", F.explode(_search(shared)("text")).alias("hit")).select("doc", "hit.*")
        hits = stored(hits.withColumnRenamed("item", "number").join(names, "number").select("doc", "item", "start", "end", "edits"), "passages")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = keyed.select("doc", F.lit(None).cast(item_type).alias("item"), *(F.lit(0).alias(c) for c in ("start", "end", "edits"))).limit(0)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """Drop the documents that contain a benchmark passage. All columns of
    the others stay as they are."""
    found = benchmark_passages(docs, benchmark, id_col, text_col, **how).select("doc").distinct()
    return unpacked(packed(docs, id_col, text_col).select("row", "doc").join(found, "doc", "left_anti"))
