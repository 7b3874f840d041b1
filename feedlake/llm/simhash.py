"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by multi-index hashing. Each
segment of the fingerprints has a table from the segment's value to the
fingerprints that hold it. A fingerprint looks up all values in a small Hamming
ball around its own segments, and what it meets there is compared in full.

Large families of near copies share whole segments. A table entry with very
many fingerprints is therefore not compared pair by pair: those who meet there
are linked through the values between them instead, which takes a fixed number
of rows for each fingerprint and loses no link."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.graph import components
from feedlake.llm.rows import document_key, named, packed, stored, unpacked
from feedlake.session import many_rows, ship_package

BITS = 64
#: Fingerprints of one table entry that are compared pair by pair.
COMPARED = 64
UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0
    for a text without words. Words end at ASCII white space, A-Z count as
    a-z, and a shingle that occurs twice votes twice."""
    words = (text or "").encode("utf-8", "replace").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype=np.uint64)
    votes = np.zeros(BITS, dtype=np.int64)
    for block in range(0, len(hashes), 1 << 16):
        part = hashes[block:block + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed number that a long column holds."""
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _segment_values(segments: list[tuple[int, int, int]]) -> Column:
    """For each segment (first bit, end, radius): its number, and every value
    up to ``radius`` flipped bits from that of ``fingerprint``."""
    found = []
    for number, (first, end, radius) in enumerate(segments):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed((1 << end) - (1 << first))))
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(first, end), r)]
        found += [F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(F.lit(_signed(f)).cast("long")).alias("value"))
                  for f in flips]
    return F.inline(F.array(*found))


def _links_between(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` (1 or 2) bits
    apart, however many are close to one another.

    Two fingerprints that differ in two bits both have the values between them
    one bit away, so all that meet at a value are linked to the least of them."""
    value = F.col("fingerprint")
    near = [value.bitwiseXOR(F.lit(_signed(1 << bit)).cast("long")) for bit in range(BITS)]
    entries = many_rows(prints.select("fingerprint", F.explode(F.array(value, *near)).alias("entry")))
    if max_bits == 1:
        met = entries.where("entry <> fingerprint").join(prints.select(value.alias("hub")), F.col("entry") == F.col("hub"))
    else:
        met = entries.withColumn("hub", F.min("fingerprint").over(Window.partitionBy("entry")))
    return met.where(_distance("fingerprint", "hub").between(1, max_bits)).select(value.alias("a"), F.col("hub").alias("b"))


def close_fingerprints(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between different values of ``prints.fingerprint``
    that connect all fingerprints at most ``max_bits`` (1 or 2) bits apart.

    ``max_bits`` + 1 differences are shared out among the segments. Close
    fingerprints differ in less than its share in at least one segment, which
    sets the radius of the ball to look up there. Segments without a share need
    no table. The number of segments changes the work, not the links."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    shares = [len(range(i, max_bits + 1, segments)) for i in range(segments)]
    balls = [(BITS * i // segments, BITS * (i + 1) // segments, share - 1) for i, share in enumerate(shares) if share]
    distinct = prints.select("fingerprint").distinct()
    key = ["segment", "value"]
    table = distinct.select("fingerprint", _segment_values([(first, end, 0) for first, end, _ in balls]))
    crowded = table.groupBy(*key).count().where(F.col("count") > COMPARED).select(*key)
    entries = (table.join(crowded, key, "left_anti").withColumnRenamed("fingerprint", "other")
               .unionByName(crowded.withColumn("other", F.lit(None).cast("long"))))
    lookups = many_rows(distinct.select("fingerprint", _segment_values(balls)))
    met = stored(lookups.join(entries, key)
                 .where(F.col("other").isNull() | (F.col("fingerprint") < F.col("other")) & (_distance("fingerprint", "other") <= max_bits))
                 .select("fingerprint", "other").distinct(), "met")
    compared = met.where("other is not null").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    return compared.unionByName(_links_between(met.where("other is null").select("fingerprint"), max_bits)).distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per input row: ``doc`` (id and text hash), ``fingerprint`` and
    ``first``, the least ``doc`` of all that chains of near copies connect to
    it, itself included.

    Null and empty texts have fingerprint 0 and are near copies of one
    another. Null ids sort before all others. An empty table gives no rows."""
    ship_package(docs.sparkSession)
    prints = stored(docs.select(document_key(id_col, text_col).alias("doc"),
                                fingerprint(named(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    roots = components(close_fingerprints(prints, max_bits))
    rooted = (many_rows(firsts).join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = many_rows(rooted).join(least, "root").select("fingerprint", F.col("least").alias("first"))
    return many_rows(prints).join(groups, "fingerprint")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least
    id, and of those the one with the least text hash. Repeated rows leave
    one row. All columns stay as they are."""
    kept = (near_copy_groups(docs, id_col, text_col, shingle_words, max_bits)
            .where("doc = first").select("doc").distinct())
    rows = packed(docs, id_col, text_col).select("row", "doc")
    return unpacked(rows.join(kept, "doc").dropDuplicates(["doc"]))
