"""Passages that occur more than once in a corpus, in one document or several.

A passage repeats if a window of ``min_words`` consecutive words starts at two
places. Every window is filed under its anchor, the short word sequence in it
with the least hash; equal windows have equal anchors. Neighbouring windows
mostly share one and form a run. Runs whose anchor occurs elsewhere are dealt
to shards by anchor, each different run once. A shard builds a compressed
index (``WordIndex``) over its runs and streams them through it: searching
backwards from the end of a window tells how far its words are found at a
second place, and where that is the whole window, it repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.filters import HashFilter
from feedlake.llm.rows import document_key, named, stored
from feedlake.llm.wordindex import WordIndex, sequence_hashes, split_words, text_blocks
from feedlake.session import ship_package

TEXT_BYTES = 4 << 20
#: Words of one index. Those of repeated runs count twice.
SHARD_WORDS = 400_000
#: Anchors with more different runs than this are split by single windows.
WIDE = 3000
RUN = "anchor long, segment long, start int, windows int"


def _runs(codes: np.ndarray, edges: np.ndarray, min_words: int, wide: HashFilter | None) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the text each is in, its anchor, the
    hash of all its words, its first word and its number of windows."""
    short = max(1, min_words // 4)
    windows = np.maximum(np.diff(edges) - min_words + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    start = np.arange(len(text)) + np.repeat(edges[:-1] - np.cumsum(windows) + windows, windows)
    if not len(text):
        return text, text.view(np.uint64), text.view(np.uint64), start, windows[:0]
    grams = np.arange(len(codes) - short + 1)
    grams = sequence_hashes(codes, grams, grams + short)
    least = np.lib.stride_tricks.sliding_window_view(grams, min_words - short + 1).argmin(axis=1)
    anchor = start + least[start]
    opens = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    if wide:
        opens |= (hot := wide.may_hold(grams[anchor]))
    at = np.flatnonzero(opens)
    text, start, anchor, count = text[at], start[at], grams[anchor[at]], np.diff(np.append(at, len(opens)))
    segment = sequence_hashes(codes, start, start + count + min_words - 1)
    if wide:
        anchor = np.where(hot[at], segment, anchor)
    return text, anchor, segment, start - edges[text], count


def _count_anchors(batches: Iterator[pa.RecordBatch], min_words: int, wide) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", TEXT_BYTES):
        words = split_words(block.column("text"))
        anchors, runs = np.unique(_runs(words.hashes, words.edges, min_words, wide.value if wide else None)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(runs)], names=["anchor", "runs"])


def _emit_runs(batches: Iterator[pa.RecordBatch], min_words: int, wide, shared) -> Iterator[pa.RecordBatch]:
    """The runs whose anchor may be among the ``shared`` ones."""
    for block in text_blocks(batches, "text", TEXT_BYTES):
        words = split_words(block.column("text"))
        runs = _runs(words.hashes, words.edges, min_words, wide.value if wide else None)
        kept = np.flatnonzero(shared.value.may_hold(runs[1]))
        text, anchor, segment, start, count = (column[kept] for column in runs)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc").take(pa.array(text)), pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)),
             pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], names=["doc", "anchor", "segment", "start", "windows"])


def _emit_words(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The words of each run that was picked in a text."""
    for block in text_blocks(batches, "text", TEXT_BYTES):
        words, picked = split_words(block.column("text")), block.column("runs")
        runs = picked.flatten()
        first = np.repeat(words.edges[:-1], pc.list_value_length(picked).to_numpy()) + runs.field("start").to_numpy()
        last = first + runs.field("windows").to_numpy() + min_words - 1
        texts = pa.array(map(words.text, first.tolist(), last.tolist()), type=pa.binary(), size=len(first)).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*(runs.field(c) for c in ("anchor", "segment", "windows", "places")), texts],
                                         names=["anchor", "segment", "windows", "places", "words"])


def repeated_windows(index: WordIndex, ids: np.ndarray, first: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Which words of ``ids`` lie in a window that the index has twice.

    Each run has its first word and its number of windows. From a repeated
    window the search leaps to the farthest one that adjoins it. When a window
    isn't repeated, the words where the search ended rule out all windows
    around them; between a repeated window and one that isn't, the end of the
    passage is found by halving."""
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    run, none = np.arange(len(first)), -1
    test = np.zeros(len(first), dtype=np.int64)
    good, bad, resume = np.full(len(first), none), np.full(len(first), none), np.zeros(len(first), dtype=np.int64)
    while len(run):
        begin = first[run] + test[run]
        word = ids[begin + size - 1]
        low, high = index.first[word], index.first[word + 1]
        length, going = np.ones(len(run), dtype=np.int64), np.arange(len(run))
        while True:
            twice = high - low > 1
            length[going[~twice]] *= -1
            going, low, high = going[twice], low[twice], high[twice]
            if not len(going) or length[going[0]] == size:
                break
            word = ids[begin[going] + size - 1 - length[going]]
            low, high = index.before(word, low, high)
            length[going] += 1
        found = length > 0
        np.add.at(edges, begin[found], 1)
        np.add.at(edges, begin[found] + size, -1)
        hit, miss = run[found], run[~found]
        good[hit], bad[miss] = test[hit], test[miss]
        # The words from here to the end of the window occur only once.
        resume[miss] = test[miss] + size + length[~found] + 1
        ahead = np.where(bad[run] > good[run], (good[run] + bad[run]) // 2, np.minimum(good[run] + size, windows[run] - 1))
        over = (good[run] == none) | (bad[run] == good[run] + 1)
        done = (good[run] == windows[run] - 1) | over & (resume[run] >= windows[run])
        test[run] = np.where(over, resume[run], ahead)
        good[run[over]] = bad[run[over]] = none
        run = run[~done]
    return np.cumsum(edges[:-1]) > 0


def _spans(runs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Repeated words of each run, as places counted from its start."""
    new = np.ones(runs.num_rows, dtype=bool)
    keys = [runs.column(c).to_numpy() for c in ("anchor", "segment")]
    new[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
    runs = runs.filter(pa.array(new))
    words = split_words(runs.column("words"))
    ids = np.unique(words.hashes, return_inverse=True)[1] + 1
    parts = np.insert(ids, words.edges[:-1], 0)
    twice = np.repeat(runs.column("places").to_numpy() > 1, np.diff(words.edges) + 1)
    index = WordIndex(np.concatenate((parts, parts[twice])), min_words)
    repeated = repeated_windows(index, ids, words.edges[:-1], runs.column("windows").to_numpy().astype(np.int64), min_words)
    own = np.repeat(np.arange(runs.num_rows), np.diff(words.edges))
    before, after = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
    before[1:] = repeated[:-1] & (own[1:] == own[:-1])
    after[:-1] = repeated[1:] & (own[1:] == own[:-1])
    low, high = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after) + 1
    run = own[low]
    columns = [runs.column(c).take(pa.array(run)) for c in ("anchor", "segment")]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array((x - words.edges[run]).astype(np.int32)) for x in (low, high))],
                                      names=["anchor", "segment", "from", "to"])


def _search(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Index runs in the order of their anchors, all of an anchor together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        sums = np.cumsum((batch.column("windows").to_numpy().astype(np.int64) + min_words) * np.minimum(batch.column("places").to_numpy(), 2))
        ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        if held and held[-1].column("anchor")[-1].as_py() != anchors[0]:
            ends = np.insert(ends, 0, 0)
        at = 0
        for end in ends[:-1].tolist():
            if size + int(sums[end - 1] if end else 0) - int(sums[at - 1] if at else 0) >= SHARD_WORDS:
                yield _spans(_together([*held, batch.slice(at, end - at)]), min_words)
                held, size, at = [], 0, end
        held.append(batch.slice(at))
        size += int(sums[-1]) - int(sums[at - 1] if at else 0)
    if held:
        yield _spans(_together(held), min_words)


def _together(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 35) -> DataFrame:
    """Words that lie in repeated windows: ``doc`` (id and text hash) and
    ``spans``, places from the first word (0) up to before the last. Spans may
    overlap. Documents without repeated windows have no row.

    Words end at ASCII white space and are compared as they are. Every row
    counts as a document of its own, so all words of a copied text repeat if
    there are ``min_words``. Null, empty and shorter texts have no windows. Rows
    that agree in id and text share one result."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(document_key(id_col, text_col).alias("doc"), named(text_col).alias("text"))
    runs, segments = _shared_runs(texts, min_words, None)
    wide = stored(segments.groupBy("anchor").count().where(F.col("count") > WIDE).select("anchor"), "wide-anchors")
    if count := wide.count():
        hot = spark.sparkContext.broadcast(HashFilter(wide, "anchor", count))
        runs, segments = _shared_runs(texts, min_words, hot)
    picked = segments.select("place.doc", F.struct("anchor", "segment", "place.start", "place.windows", "places").alias("run"))
    sources = texts.join(picked.groupBy("doc").agg(F.collect_list("run").alias("runs")), "doc").select("text", "runs")
    words = sources.mapInArrow(lambda b: _emit_words(b, min_words), "anchor long, segment long, windows int, places long, words string")
    sharded = words.repartition("anchor").sortWithinPartitions("anchor", "segment")
    found = sharded.mapInArrow(lambda b: _search(b, min_words), "anchor long, segment long, from int, to int")
    found = found.groupBy("anchor", "segment").agg(F.collect_list(F.struct("from", "to")).alias("parts"))
    moved = F.transform("parts", lambda p: F.struct((p["from"] + F.col("start")).alias("from"), (p["to"] + F.col("start")).alias("to")))
    return runs.join(found, ["anchor", "segment"]).groupBy("doc").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def _shared_runs(texts: DataFrame, min_words: int, wide) -> tuple[DataFrame, DataFrame]:
    """Runs whose anchor occurs at two places or more, and the different ones
    among them, each with one of its places and their number. A few other runs
    may be among the first."""
    doc = texts.schema["doc"].dataType.simpleString()
    anchors = texts.mapInArrow(lambda b: _count_anchors(b, min_words, wide), "anchor long, runs long")
    anchors = stored(anchors.groupBy("anchor").agg(F.sum("runs").alias("runs")).where("runs > 1").select("anchor"), "shared-anchors")
    shared = texts.sparkSession.sparkContext.broadcast(HashFilter(anchors, "anchor", anchors.count()))
    runs = stored(texts.mapInArrow(lambda b: _emit_runs(b, min_words, wide, shared), f"doc {doc}, {RUN}"), "runs")
    segments = runs.groupBy("anchor", "segment").agg(F.min(F.struct("doc", "start", "windows")).alias("place"), F.count("*").alias("places"))
    return runs, stored(segments.join(anchors, "anchor"), "segments")


def kept_words(text: Column, spans: Column) -> Column:
    """``n_words`` of a text, ``n_removed``, the number of those that lie in
    ``spans``, and the ``text`` of the others, joined by single spaces. Null
    spans remove nothing."""
    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            counts, removals, rests = [], [], []
            for one, gone in zip(texts, removed):
                words = (one.as_py() or "").encode().split()
                counts.append(len(words))
                if gone.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, gone.values.field("from").to_numpy(), 1)
                    np.add.at(edges, gone.values.field("to").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removals.append(counts[-1] - len(words))
                rests.append(b" ".join(words).decode())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removals, pa.int64()), pa.array(rests, pa.string())],
                                             names=["n_words", "n_removed", "text"])

    return kept(text, spans)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 35) -> DataFrame:
    """One row per input row: ``doc``, ``n_words``, ``n_removed``, and ``text``
    without the words that ``repeated_passages`` finds."""
    spans = repeated_passages(docs, id_col, text_col, min_words)
    texts = docs.select(document_key(id_col, text_col).alias("doc"), named(text_col).alias("text"))
    return texts.join(spans, "doc", "left").select("doc", kept_words(F.col("text"), F.col("spans")).alias("kept")).select("doc", "kept.*")
