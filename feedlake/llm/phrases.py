"""Phrases of a language: words that follow one another more often than their
own frequencies explain.

Each shard of the texts gets an index over its words, in both reading
directions. Phrases grow in it by a word at a time, to the left and to the
right in turn, and every step yields all longer phrases with their counts. The
counts of all shards are added up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.filters import HashFilter
from feedlake.llm.rows import named, stored
from feedlake.llm.wordindex import WordIndex, mixed, split_words, text_blocks
from feedlake.session import many_rows, ship_package

#: Characters that no phrase reaches across.
BREAKS = b".,;:!?\n\v\f\r"
#: Bytes of text and words of one shard.
SHARD_BYTES, SHARD_WORDS = 6 << 20, 1_000_000
UNKNOWN = "und"
#: Hashes are counted in ranges, one for so many bytes of text.
LEAST_RANGES, RANGE_BYTES = 128, 16 << 20


@dataclass
class _Shard:
    """Words of a block of texts: the number of each (from 1), whether it
    opens a piece, and for each number its hash, language and text, which lies
    in ``raw`` between ``starts`` and ``ends``. ``seeds`` are the hashes of the
    languages, ``totals`` the words of each."""

    ids: np.ndarray
    opens: np.ndarray
    codes: np.ndarray
    langs: pa.Array
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    totals: np.ndarray

    @cached_property
    def names(self) -> pa.Array:
        raw = self.raw.tobytes()
        return pa.array([raw[s:e] for s, e in zip(self.starts.tolist(), self.ends.tolist())], type=pa.binary()).cast(pa.string())


def _shard(block: pa.RecordBatch) -> _Shard:
    words = split_words(block.column("text"), b" \t" + BREAKS, lower=True)
    is_break = np.zeros(256, dtype=bool)
    is_break[list(BREAKS)] = True
    piece = np.searchsorted(np.flatnonzero(is_break[words.raw]), words.starts)
    opens = np.ones(len(piece), dtype=bool)
    opens[1:] = piece[1:] != piece[:-1]
    opens[words.edges[:-1][words.edges[:-1] < len(piece)]] = True
    langs = block.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x.as_py().encode(), 42) for x in langs.dictionary], dtype=np.uint64)
    lang = np.repeat(langs.indices.to_numpy(), np.diff(words.edges))
    ids, codes = pd.factorize(mixed(words.hashes ^ seeds[lang]))
    at = np.empty(len(codes), dtype=np.int64)
    at[ids[::-1]] = np.arange(len(ids) - 1, -1, -1)
    return _Shard(ids + 1, opens, codes, langs.dictionary.take(pa.array(lang[at])), words.raw, words.starts[at], words.ends[at],
                  seeds, np.bincount(lang, minlength=len(seeds)))


def _parts(shard: _Shard, most_words: int) -> Iterator[tuple[np.ndarray, int]]:
    """Sequences to index, pieces set apart by 0, each with the sign of its
    counts. Where a very long text is cut within a piece, both parts have the
    words around the cut, and those are taken off once."""
    at, n = 0, len(shard.ids)
    while at < n:
        to = min(n, at + SHARD_WORDS)
        places = np.flatnonzero(shard.opens[at:to])
        yield np.append(np.insert(shard.ids[at:to], places, 0), 0), 1
        if to == n:
            return
        at = to
        while at > to - most_words + 1 and not shard.opens[at]:
            at -= 1
        if at < to:
            places = np.flatnonzero(shard.opens[at:to])
            yield np.append(np.insert(shard.ids[at:to], places, 0), 0), -1


def grown_phrases(ids: np.ndarray, most_words: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """All phrases of ``ids`` with two words or more, by length: their word
    numbers by position, and their counts."""
    if len(ids) < 2:
        return
    ahead = WordIndex(ids, most_words)
    back = WordIndex(ids[::-1], most_words) if most_words > 2 else ahead
    phrase = [np.flatnonzero(np.diff(ahead.first)[1:]) + 1]
    low, high = ahead.first[phrase[0]], ahead.first[phrase[0] + 1]
    back_low = low
    for length in range(2, most_words + 1):
        if length % 2 == 0:
            parent, word, low, high, smaller = ahead.all_before(low, high)
            phrase, back_low = [word, *(p[parent] for p in phrase)], back_low[parent] + smaller
        else:
            parent, word, back_low, back_high, smaller = back.all_before(back_low, back_low + high - low)
            phrase, low = [*(p[parent] for p in phrase), word], low[parent] + smaller
            high = low + back_high - back_low
        keep = np.flatnonzero(word)
        phrase, low, high, back_low = [p[keep] for p in phrase], low[keep], high[keep], back_low[keep]
        yield phrase, high - low


def _pair_hash(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(codes[a - 1] * np.uint64(3) + codes[b - 1])


def _count_pairs(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of the languages, words and pairs of words of each
    shard, packed by ranges of hashes."""
    for block in text_blocks(batches, "text", SHARD_BYTES):
        shard = _shard(block)
        first = np.flatnonzero(~shard.opens[1:])
        pairs, found = np.unique(_pair_hash(shard.codes, shard.ids[first], shard.ids[first + 1]), return_counts=True)
        codes = np.concatenate((shard.seeds, shard.codes, pairs))
        counts = np.concatenate((shard.totals, np.bincount(shard.ids, minlength=len(shard.codes) + 1)[1:], found)).astype(np.int32)
        part = codes % np.uint64(ranges)
        order = np.argsort(part.astype(np.uint16) if ranges <= 1 << 16 else part, kind="stable")
        part, codes, counts = part[order], codes[order], counts[order]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        columns = [pa.array([x[s:e].tobytes() for s, e in zip(edges, edges[1:])], pa.binary()) for x in (codes, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]].view(np.int64)), *columns], names=["part", "codes", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Codes with ``min_count`` or more occurrences, from packed counts in the
    order of their ranges."""
    codes, counts, part = [], [], None

    def summed() -> pa.RecordBatch:
        code = np.frombuffer(b"".join(codes), dtype=np.int64)
        order = np.argsort(code)
        code, count = code[order], np.frombuffer(b"".join(counts), dtype=np.int32)[order]
        starts = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
        count = np.add.reduceat(count, starts, dtype=np.int64)
        often = count >= min_count
        return pa.RecordBatch.from_arrays([pa.array(code[starts][often]), pa.array(count[often])], names=["code", "count"])

    for batch in batches:
        for at, *packed in zip(*(batch.column(c) for c in ("part", "codes", "counts"))):
            if at.as_py() != part:
                if codes:
                    yield summed()
                codes, counts, part = [], [], at.as_py()
            codes.append(packed[0].as_py())
            counts.append(packed[1].as_py())
    if codes:
        yield summed()


def _cut_at_rare_pairs(shard: _Shard, frequent: HashFilter) -> _Shard:
    """The shard without the words that no phrase of frequent pairs has; what
    remains of a piece falls into smaller ones."""
    apart = np.ones(len(shard.ids) + 1, dtype=bool)
    apart[1:-1] = shard.opens[1:] | ~frequent.may_hold(_pair_hash(shard.codes, shard.ids[:-1], shard.ids[1:]))
    inside = ~(apart[:-1] & apart[1:])
    return replace(shard, ids=shard.ids[inside], opens=apart[:-1][inside])


def _count_phrases(batches: Iterator[pa.RecordBatch], most_words: int, frequent) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", SHARD_BYTES):
        shard = _shard(block)

        def counted(phrase: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
            words = [shard.names.take(pa.array(p - 1)) for p in phrase]
            text = pc.binary_join_element_wise(*words, " ") if len(words) > 1 else words[0]
            return pa.RecordBatch.from_arrays([shard.langs.take(pa.array(phrase[0] - 1)), text, pa.array(np.full(len(counts), len(phrase), dtype=np.int32)),
                                               pa.array(counts)], names=["lang", "phrase", "words", "count"])

        often = np.flatnonzero(frequent.value.may_hold(shard.codes))
        yield counted([often + 1], np.bincount(shard.ids, minlength=len(shard.codes) + 1)[1:][often])
        if len(shard.ids):
            for ids, sign in _parts(_cut_at_rare_pairs(shard, frequent.value), most_words):
                for phrase, counts in grown_phrases(ids, most_words):
                    yield counted(phrase, sign * counts)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 3,
                  min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """How often phrases of up to ``most_words`` words (one or more) occur, for
    those with at least ``min_count`` occurrences: ``lang``, ``phrase``, ``words``
    and ``count``; and the number of words of each of their languages, ``n``.

    A-Z count as a-z. Words end at spaces and tabs; no phrase reaches across
    ``BREAKS``. Occurrences may overlap. A null language is ``und``, a null text
    has no words. Words and pairs of words are counted by hash first; the index
    then holds only what consists of frequent pairs."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(named(text_col).alias("text"), F.coalesce(named(lang_col), F.lit(UNKNOWN)).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, size // RANGE_BYTES)
    packed = texts.mapInArrow(lambda b: _count_pairs(b, ranges), "part long, codes binary, counts binary")
    often = stored(packed.repartition("part").sortWithinPartitions("part")
                   .mapInArrow(lambda b: _add_up(b, min_count), "code long, count long"), "frequent-pairs")
    frequent = spark.sparkContext.broadcast(HashFilter(often, "code", often.count()))
    counts = stored(texts.mapInArrow(lambda b: _count_phrases(b, most_words, frequent), "lang string, phrase string, words int, count long")
                    .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count), "phrases")
    totals = counts.select("lang").distinct().withColumn("code", F.xxhash64("lang")).join(many_rows(often), "code")
    return counts, totals.select("lang", F.col("count").alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 3, min_count: int = 10,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or more words of each language: ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two
    parts it falls into most easily, the words ``n`` of the language, and
    ``score``.

    Cut in two, a phrase has the score a * a / (l * r) in millionths, rounded
    down; its lowest-scoring cut counts, the first of equal ones. A phrase is
    left out if a longer one around it has at least ``inside`` percent of its
    occurrences. Higher scores come first, then higher counts, then phrases in
    byte order. Tables without a frequent phrase give no rows."""
    counts, totals = phrase_counts(docs, text_col, lang_col, most_words, min_count)
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    # If a phrase around this one by several words is frequent enough, so is
    # one around it by a single word.
    shorter = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1)))
    around = found.where("words > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = many_rows(found).join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {inside} * a"))
    cuts = (whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(many_rows(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))), ["lang", side])
    big = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"over": big("a") * big("a") * F.lit(1_000_000), "under": big("l") * big("r")}).withColumn("score", F.expr("over div under"))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
