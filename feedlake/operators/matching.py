"""Which of many texts contain which of many words.

Words are found by their rarest run of characters. A text is only compared
with words whose rarest run it has, so the work follows the number of matches
and neither the number of words nor their lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import many_rows, stored


def _pairs(text: Column) -> Column:
    """Every two neighbouring characters."""
    # The group looks ahead, so the next match starts one character later.
    return F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), 1)


def containing(texts: DataFrame, keys: list[str], text: str, words: DataFrame, word: str = "word",
               shortest: int = 0) -> DataFrame:
    """``(*keys, word)`` for every text that contains a word, once each.

    ``keys`` identify a row of ``texts``, and ``word`` one of ``words``. An empty
    word is in every text; null texts and words match nothing. If no word has
    fewer than ``shortest`` characters, saying so saves work."""
    runs = _pairs(F.col(text))
    if shortest < 2:
        runs = F.concat(runs, F.array(F.lit("")), F.regexp_extract_all(F.col(text), F.lit("(?s)(.)"), 1))
    pieces = texts.where(F.col(text).isNotNull()).select(*keys, F.explode(F.array_distinct(runs)).alias("_run"))
    counts = pieces.groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    own = F.when(F.char_length(word) > 1, _pairs(F.col(word))).otherwise(F.array(word))
    rarest = (many_rows(words.select(word, F.explode(own).alias("_run"))).join(counts, "_run")
              .groupBy(word).agg(F.count(F.lit(1)).alias("_known"), F.min_by("_run", F.struct("_n", "_run")).alias("_run"))
              # A word with a run that no text has is in no text either.
              .where(F.col("_known") >= F.greatest(F.char_length(word) - 1, F.lit(1))))
    sought = stored(rarest.groupBy("_run").agg(F.collect_list(word).alias("_words")), "sought")
    # Of a left join, Spark sends the words to all executors if they are few, but never the pieces of all texts.
    met = pieces.join(sought, "_run", "left").select(*keys, F.explode_outer("_words").alias(word)).where(F.col(word).isNotNull())
    return (many_rows(met).join(texts.select(*keys, text), keys)
            .where(F.contains(F.col(text), F.col(word))).select(*keys, word))
