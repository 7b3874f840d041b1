"""Quality rules for documents: repetition and symbols within a text, and
lines that a host repeats across its documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.rows import document_key, named, packed, stored, unpacked
from feedlake.session import ship_package

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<struct<no:int,hash:long,words:int>>"


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of 8 words found at least twice.
    Windows are compared by 64-bit hashes."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (codes[i:i + n] ^ (codes[i:i + n] >> np.uint64(29)))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_measures(text: str | None) -> tuple:
    """The values of ``STATS`` and ``LINES`` for one text.

    ``lines`` has every line with a word: its number, the hash of its words
    in lower case and their count."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines, seen, repeats = [], set(), 0
    for no, line in enumerate(text.split("\n")):
        own = line.encode("utf-8", "replace").split()
        if own:
            repeats += line in seen
            seen.add(line)
            normal = b" ".join(own).decode().lower().encode()
            lines.append({"no": no, "hash": xxhash.xxh64_intdigest(normal) - (1 << 63), "words": len(own)})
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), lines)


def measured(text: Column) -> Column:
    @F.pandas_udf(f"{STATS}, {LINES}")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [*(x.split()[0] for x in STATS.split(", ")), "lines"]
        for batch in texts:
            yield pd.DataFrame([text_measures(t) for t in batch], columns=names)

    return measure(text)


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
           max_documents: int = 100, min_words: int = 10, min_share: float = 0.1) -> DataFrame:
    """One row per input row: ``doc`` (id and text hash), the measures of the
    text, ``common_lines`` (numbers of the lines to remove; null for none),
    ``words_left``, ``base_failed`` and ``kept``.

    A line is removed where more than ``max_documents`` different texts of
    the same host have it; exact copies of a text count once, so a document
    isn't judged by how often it was copied. A document is rejected when it
    fails the base rules (too few words, or over 30 % of its words repeated),
    or when the removed lines leave fewer than ``min_words`` words or less
    than ``min_share`` of them. Null hosts form one host. Null and empty texts
    have no words and are rejected."""
    ship_package(docs.sparkSession)
    table = stored(docs.select(document_key(id_col, text_col).alias("doc"), F.struct(named(host_col)).alias("host"),
                               measured(named(text_col)).alias("m")).select("doc", "host", "m.*"), "measures")
    lines = table.select("doc", "host", F.explode("lines").alias("line")).select("doc", "host", "line.*")
    common = stored(lines.select("host", "hash", F.col("doc.text_hash").alias("text_hash")).distinct()
                    .groupBy("host", "hash").count().where(F.col("count") > max_documents).drop("count"), "common-lines")
    removed = (lines.join(common, ["host", "hash"]).select("doc", "no", "words").distinct()
               .groupBy("doc").agg(F.collect_list("no").alias("common_lines"), F.sum("words").alias("words_removed")))
    left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (table.drop("lines", "host").join(removed, "doc", "left")
            .withColumns({"words_left": left, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= min_words)
                        & (F.col("words_left") >= min_share * F.col("n_words"))))


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers; unchanged if null."""
    rest = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(numbers, i))
    return F.when(numbers.isNull(), text).otherwise(F.array_join(rest, "\n"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source", **limits) -> DataFrame:
    """Drop the documents that ``judged`` rejects and remove common lines
    from the others. All other columns stay as they are."""
    verdicts = (judged(docs, id_col, text_col, host_col, **limits).where("kept")
                .select("doc", "common_lines").dropDuplicates(["doc"]))
    rows = packed(docs, id_col, text_col).join(verdicts, "doc")
    return unpacked(rows.select(F.col("row").withField(f"`{text_col}`", without_lines(F.col("text"), F.col("common_lines"))).alias("row")))
