"""The search for words in texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlake.operators.matching import containing
from feedlake.session import stored


def test_pieces_of_texts_are_not_broadcast(spark, small_broadcasts):
    letters = F.transform(F.sequence(F.lit(0), F.lit(149)), lambda i: F.char(F.lit(33) + F.pmod(i * (F.col("id") % 7 + 1), F.lit(90))))
    texts = spark.range(30_000).select("id", F.concat(F.array_join(letters, ""), F.when(F.col("id") % 100 == 0, "~needle~")).alias("text")).union(
        spark.createDataFrame([(-1, "a needle"), (-2, "needl"), (-3, None)], "id long, text string"))
    words = spark.range(20_000).select(F.concat(F.lit("word"), "id").alias("word")).union(
        spark.createDataFrame([("needle",), ("nowhere",), (None,)], "word string"))
    found = containing(stored(texts, "texts"), ["id"], "text", stored(words, "words"))
    assert {(r.id, r.word) for r in found.collect()} == {(-1, "needle")} | {(i, "needle") for i in range(0, 30_000, 100)}
