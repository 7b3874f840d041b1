"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary
of raw text in that language. The language whose dictionary gives the
smallest result is the prediction; when the next one is nearly as small, the
prediction is marked as unreliable."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.rows import named
from feedlake.session import ship_package

UNDETERMINED = "und"
#: Digits and marks tell the layout of a text rather than its language.
IGNORED = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalpha())
LETTER = re.compile(r"[^\W\d_]")
LEVEL = 3
#: Parts in which the texts of a language are ranked.
PARTS = 16
#: Characters of a passage that a dictionary takes from a text.
PASSAGE = 256


def language_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                          texts_per_language: int = 400, dictionary_bytes: int = 110_000) -> dict[str, bytes]:
    """A dictionary of raw lower-case text for each language of ``docs``.

    Per language, the ``texts_per_language`` texts with the least hashes are
    cut into passages. Those with the least hashes, from anywhere in the texts,
    fill the dictionary up to ``dictionary_bytes``. The two numbers bound the
    sample, whatever the size of ``docs``. Rows without text or language are
    passed over; a repeated text or passage counts once."""
    text, lang = named(text_col), named(lang_col)

    def least(hashes: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("ord"))
        return hashes.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).drop("rank")

    rows = docs.where(lang.isNotNull() & text.rlike(r"\p{L}")).select(lang.alias("lang"), F.xxhash64(text).alias("ord"), text.alias("text"))
    # Chosen in parts first, so that no task ranks all texts of a language.
    hashes = rows.select("lang", "ord").distinct().withColumn("part", F.pmod("ord", F.lit(PARTS)))
    chosen = least(least(hashes, "lang", "part"), "lang").drop("part")
    # At most texts_per_language rows for each language.
    sample = rows.join(F.broadcast(chosen), ["lang", "ord"]).dropDuplicates(["lang", "ord"])
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE))
    passages = (sample.select("lang", F.explode(F.transform(starts, lambda at: F.substring("text", at, F.lit(PASSAGE)))).alias("text"))
                .distinct().withColumn("ord", F.xxhash64("text")))
    before = F.sum(F.octet_length("text")).over(Window.partitionBy("lang").orderBy("ord", "text").rowsBetween(Window.unboundedPreceding, -1))
    # Marks and digits are left out below, hence twice the bytes.
    taken = passages.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < 2 * dictionary_bytes)
    found: dict[str, list[bytes]] = {}
    for row in taken.orderBy("lang", "ord", "text").collect():
        found.setdefault(row.lang, []).append(plain(row.text))
    return {lang: b"\n".join(texts)[:dictionary_bytes] for lang, texts in found.items()}


def plain(text: str) -> bytes:
    """Lower-case words of ``text`` without ASCII digits and marks."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(None, IGNORED).split())


class Classifier:
    """Compressors for a set of languages."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.compressors = {}
        for lang, raw in dictionaries.items():
            data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=data, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.compressors or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        data = plain(text)
        sizes = sorted((len(c.compress(data)), lang) for lang, c in self.compressors.items())
        best, lang = sizes[0]
        # Each further byte halves the odds of a language.
        score = 1 / sum(2.0 ** max(best - size, -60) for size, _ in sizes)
        reliable = len(sizes) == 1 or sizes[1][0] - best >= max(1, self.min_margin * best)
        return lang, score, reliable


def predicted_language(text: Column, dictionaries: dict[str, bytes], docs: DataFrame,
                       min_margin: float = 0.01) -> Column:
    """``lang``, ``score`` (0 to 1) and ``reliable`` for a text column of
    ``docs``.

    ``reliable`` is false when the second-best compressed size is within
    ``min_margin`` of the best; of equal sizes the first language in
    alphabetical order wins. A null text and one without letters give
    ``und`` with score 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("struct<lang:string,score:double,reliable:boolean>")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value, min_margin)
        for batch in texts:
            yield pd.DataFrame([classifier.predict(t) for t in batch], columns=["lang", "score", "reliable"])

    return predict(text)
