"""Removal of lines that repeat across a corpus, small edits included.

Lines within ``max_edits`` edits of one another are found by a
segment-partition join. Each line is split into ``max_edits`` + 1 segments;
of two lines so close, one contains a segment of the other unchanged, at a
place that their lengths narrow down to a few. Lines that share such an entry
are compared by a banded bit-parallel edit distance, each until one close line
before it is found."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.edits import within
from feedlake.llm.filters import HashFilter
from feedlake.llm.quality import without_lines
from feedlake.llm.rows import document_key, named, packed, stored, unpacked
from feedlake.llm.wordindex import mixed, sequence_hashes
from feedlake.session import ship_package

ENTRIES = "entry long, line long, sketch long, indexed boolean"
#: Lines that a task remembers as handled; when full, it starts afresh.
REMEMBERED = 500_000
#: Characters of lines that are entered at once.
ENTERED = 1 << 20
#: Up to this many lines of an entry are sifted by their sketches; entries
#: with more lines than ``LARGE`` are dealt to smaller groups.
SIFTED, LARGE = 512, 20_000
#: Lines that are compared at once, and the earlier ones they are held against.
COMPARED, AGAINST = 64, 8192


def normal_lines(text: str | None, min_chars: int) -> list[tuple[int, str]]:
    """Number and normal form (lower case, single spaces) of every line that
    is long enough to be told apart from others."""
    found = ((no, " ".join(line.split()).lower()) for no, line in enumerate((text or "").split("\n")))
    return [(no, line) for no, line in found if len(line) >= min_chars]


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def sketches(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each line, one bit for each class of characters: whether it occurs
    an odd number of times. An edit changes two bits at most. ``codes`` are the
    characters of all lines, ``sizes`` their numbers."""
    slots = np.repeat(np.arange(len(sizes)) << 6, sizes) | codes & 63
    counts = np.bincount(slots, minlength=len(sizes) << 6).astype(np.uint8) & 1
    return np.packbits(counts).view(">i8").astype(np.int64)


@lru_cache(maxsize=20_000)
def places(size: int, max_edits: int) -> tuple[np.ndarray, list[bool]]:
    """Where the entries of a line of ``size`` characters lie: (start, end,
    seed for the hash), and for each whether it is a segment of the line
    itself. The others are places where a segment of a line up to
    ``max_edits`` characters shorter may lie."""
    parts, found, own = max_edits + 1, [], []
    for gap in range(min(max_edits, size - parts) + 1):
        other = size - gap
        for i in range(parts):
            start, end = i * other // parts, (i + 1) * other // parts
            low = max(start - i, start + gap - (max_edits - i), 0)
            high = min(start + i, start + gap + (max_edits - i), size - (end - start))
            for at in range(low, high + 1):
                found.append((at, at + end - start, other * parts + i))
                own.append(gap == 0 and at == start)
    return np.array(found, dtype=np.int64).reshape(-1, 3), own


def _emit_entries(batches: Iterator[pa.RecordBatch], min_chars: int, max_edits: int) -> Iterator[pa.RecordBatch]:
    handled: set[int] = set()
    for batch in batches:
        lines, hashes, room = [], [], ENTERED
        for text in batch.column("text"):
            for _, line in normal_lines(text.as_py(), min_chars):
                if (own := line_hash(line)) in handled:
                    continue
                if len(handled) > REMEMBERED:
                    handled.clear()
                handled.add(own)
                lines.append(line)
                hashes.append(own)
                room -= len(line)
            if room < 0:
                yield _entries(lines, hashes, max_edits)
                lines, hashes, room = [], [], ENTERED
        yield _entries(lines, hashes, max_edits)


def _entries(lines: list[str], hashes: list[int], max_edits: int) -> pa.RecordBatch:
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), dtype=np.uint32)
    sizes = np.array([len(x) for x in lines], dtype=np.int64)
    found = [places(n, max_edits) for n in sizes.tolist()]
    counts = np.array([len(own) for _, own in found], dtype=np.int64)
    start, end, seed = np.concatenate([np.empty((0, 3), dtype=np.int64), *(f for f, _ in found)]).T
    first = np.repeat(np.cumsum(sizes) - sizes, counts)
    entry = mixed(sequence_hashes(mixed(codes.astype(np.uint64)), first + start, first + end) + mixed(seed.astype(np.uint64)))
    own = [np.repeat(x, counts) for x in (np.array(hashes, dtype=np.int64), sketches(codes, sizes))]
    indexed = np.fromiter((x for _, own in found for x in own), dtype=bool, count=len(entry))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (entry.view(np.int64), *own, indexed)], names=["entry", "line", "sketch", "indexed"])


def _resembling(bits: np.ndarray, indexed: np.ndarray, most: int) -> np.ndarray:
    """Which lines of an entry have a sketch that differs from another's in at
    most ``most`` bits, one of the two being indexed there."""
    near = (np.bitwise_count(bits[:, None] ^ bits) <= most) & (indexed[:, None] | indexed)
    np.fill_diagonal(near, False)
    return near.any(axis=1)


def _dealt(entry: np.ndarray, line: np.ndarray, bits: np.ndarray, most: int) -> pa.RecordBatch:
    """Lines of a large entry in smaller groups, one for each of ``most`` + 1
    parts of the sketch; of two close lines, one part is equal."""
    lows = np.arange(0, 64, -(-64 // (most + 1)), dtype=np.uint64)
    part = bits[:, None] >> lows & np.uint64((1 << int(lows[1])) - 1) | lows << np.uint64(32)
    return _groups(mixed(entry.view(np.uint64)[:, None] + mixed(part)).view(np.int64).ravel(), np.repeat(line, len(lows)))


def _groups(group: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(group), pa.array(line)], names=["group", "line"])


def _meet(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Groups of lines to compare, from entries in order of (entry, line). A
    line gives at most one row for its entry, or one for each part of its
    sketch if the entry is large."""
    held, large = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        own = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("entry", "line", "sketch", "indexed")]
        held = own if held is None else [np.concatenate(x) for x in zip(held, own)]
        # A line may be entered twice, once as indexed: rows are sorted so
        # that the indexed one comes first.
        repeat = np.concatenate(([False], (held[0][1:] == held[0][:-1]) & (held[1][1:] == held[1][:-1])))
        held = [x[~repeat] for x in held]
        last = np.searchsorted(held[0], held[0][-1])  # the last entry may go on
        if last:
            yield from _entries_met(*(x[:last] for x in held), large, most)
            held = [x[last:] for x in held]
        if len(held[0]) > LARGE:
            large = held[0][0]
            yield from _entries_met(*held, large, most)
            held = [x[-1:] for x in held]
    if held is not None:
        yield from _entries_met(*held, large, most)


def _entries_met(entry, line, bits, indexed, large: int | None, most: int) -> Iterator[pa.RecordBatch]:
    bits = bits.view(np.uint64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(entry)) + 1, [len(entry)]))
    kept = np.zeros(len(entry), dtype=bool)
    for s, e in zip(*(x[(np.diff(edges) > 1) | (entry[edges[:-1]] == large)].tolist() for x in (edges[:-1], edges[1:]))):
        if e - s > LARGE or entry[s] == large:
            yield _dealt(entry[s:e], line[s:e], bits[s:e], most)
        else:
            kept[s:e] = e - s > SIFTED or _resembling(bits[s:e], indexed[s:e], most)
    yield _groups(entry[kept], line[kept])


def pair_sketch(line: str) -> np.ndarray:
    """One bit of 256 for each class of neighbouring characters: whether such
    pairs occur an odd number of times. An edit changes four bits at most."""
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), dtype=np.uint32)
    pairs = (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(24)
    return np.packbits(np.bincount(pairs, minlength=256).astype(np.uint8) & 1).view(np.uint64)


def edited_copies(lines: list[str], max_edits: int) -> np.ndarray:
    """Which of ``lines`` have another one within ``max_edits`` edits before
    them. Each is compared until the first such line."""
    found = np.zeros(len(lines), dtype=bool)
    sketches = np.stack([pair_sketch(x) for x in lines])
    for at in range(1, len(lines), COMPARED):
        open_ = np.arange(at, min(len(lines), at + COMPARED))
        for low in range(0, int(open_[-1]), AGAINST):
            others = np.arange(low, min(low + AGAINST, int(open_[-1])))
            apart = np.bitwise_count(sketches[open_][:, None] ^ sketches[others]).sum(axis=2, dtype=np.uint16)
            near = (apart <= 4 * max_edits) & (others < open_[:, None])
            close = np.array([any(within(lines[i], lines[low + j], max_edits) for j in np.flatnonzero(row).tolist())
                              for i, row in zip(open_.tolist(), near)])
            found[open_[close]] = True
            open_ = open_[~close]
            if not len(open_):
                break
    return found


def _compare(batches: Iterator[pa.RecordBatch], max_edits: int) -> Iterator[pa.RecordBatch]:
    """Lines with a close one before them, from groups in order."""
    group, lines, texts = None, [], []
    copies: set[int] = set()

    def finish() -> None:
        if len(lines) > 1:
            copies.update(lines[i] for i in np.flatnonzero(edited_copies(texts, max_edits)).tolist())

    for batch in batches:
        for one, line, text in zip(*(batch.column(n).to_pylist() for n in ("group", "line", "text"))):
            if one != group:
                finish()
                group, lines, texts = one, [], []
            if not lines or lines[-1] != line:
                lines.append(line)
                texts.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64(), size=len(copies))], names=["line"])
        copies.clear()
    finish()
    yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64(), size=len(copies))], names=["line"])


def lines_to_compare(docs: DataFrame, text_col: str, min_chars: int, max_edits: int) -> DataFrame:
    """Groups of line hashes: ``group`` and ``line``. Two different lines within
    ``max_edits`` edits are in one group at least."""
    entries = docs.select(named(text_col).alias("text")).mapInArrow(lambda b: _emit_entries(b, min_chars, max_edits), ENTRIES)
    ordered = entries.repartition("entry").sortWithinPartitions("entry", "line", F.desc("indexed"))
    return ordered.mapInArrow(lambda b: _meet(b, 2 * max_edits), "group long, line long")


def _picked_texts(batches: Iterator[pd.DataFrame], min_chars: int, picked) -> Iterator[pd.DataFrame]:
    given: set[int] = set()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            numbered = normal_lines(text, min_chars)
            hashes = np.array([line_hash(line) for _, line in numbered], dtype=np.int64)
            for i in np.flatnonzero(picked.value.may_hold(hashes)).tolist():
                if (own := int(hashes[i])) not in given:
                    if len(given) > REMEMBERED:
                        given.clear()
                    given.add(own)
                    rows.append((own, numbered[i][1]))
        yield pd.DataFrame(rows, columns=["line", "text"])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = 30, max_edits: int = 2) -> DataFrame:
    """The lines to remove from each document: ``doc`` (id and text hash) and
    ``copies``, the numbers of its lines. Documents without such lines have no
    row.

    A line is a copy if the same line, but for case and white space, stands
    earlier in the corpus (by document id, text hash and line number), or one
    within ``max_edits`` edits does. The first line of a chain of such lines
    thus always stays. Lines under ``min_chars`` characters are copies only of
    equal ones; empty lines and null texts never are. Repeated rows share one
    result."""
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("array<struct<no:int,line:long>>")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"no": no, "line": line_hash(x)} for no, x in normal_lines(t, 1)] for t in batch], dtype=object)

    lines = stored(docs.select(document_key(id_col, text_col).alias("doc"), F.explode(hashed(named(text_col))).alias("x"))
                   .select("doc", "x.no", "x.line"), "lines")
    place = F.struct("doc", "no")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), (F.min(place) < F.max(place)).alias("repeats"))
    groups = stored(lines_to_compare(docs, text_col, min_chars, max_edits), "line-groups")
    wanted = groups.select("line").distinct()
    picked = spark.sparkContext.broadcast(HashFilter(wanted, "line", wanted.count()))
    texts = (docs.select(named(text_col).alias("text")).mapInPandas(lambda b: _picked_texts(b, min_chars, picked), "line long, text string")
             .dropDuplicates(["line"]).join(firsts.select("line", "first"), "line"))
    compared = groups.join(texts, "line").repartition("group").sortWithinPartitions("group", "first").select("group", "line", "text")
    later = compared.mapInArrow(lambda b: _compare(b, max_edits), "line long").distinct().withColumn("edited", F.lit(True))
    known = (firsts.join(later, "line", "left").where(F.col("repeats") | F.col("edited"))
             .select("line", "first", F.coalesce("edited", F.lit(False)).alias("edited")))
    return (lines.join(known, "line").where(F.col("edited") | (place > F.col("first"))).select("doc", "no").distinct()
            .groupBy("doc").agg(F.array_sort(F.collect_list("no")).alias("copies")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 30, max_edits: int = 2) -> DataFrame:
    """Remove the lines that ``repeated_lines`` names. Documents that have no
    word left by that are dropped, as all their lines stand elsewhere; those
    without words before stay. All other columns stay as they are."""
    copies = repeated_lines(docs, id_col, text_col, min_chars, max_edits)
    rows = packed(docs, id_col, text_col).join(copies, "doc", "left")
    rows = rows.select("row", "copies", without_lines(F.col("text"), F.col("copies")).alias("rest"))
    rows = rows.where(F.col("copies").isNull() | F.col("rest").rlike(r"\S"))
    return unpacked(rows.select(F.col("row").withField(f"`{text_col}`", F.col("rest")).alias("row")))
