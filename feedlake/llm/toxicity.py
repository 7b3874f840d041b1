"""Toxicity scores: gradient-boosted trees over dense features, calibrated by
isotonic regression.

The lexicon is learned from the labelled texts: whole words and word
beginnings that are far more common in toxic texts than in others. Features
are densities and rates over the whole text, so long and short texts are
scored alike."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import named, stored
from feedlake.session import ship_package

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
#: Letters replaced by look-alikes or broken up by symbols: "1diot", "st*pid", "i.d.i.o.t".
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$!*#%]+[^\W\d_]|\b(?:[^\W\d_][ .\-_*]){3,}[^\W\d_]\b")
LOOKALIKE = str.maketrans("013457@$!", "oieastasi")
#: Pronouns of address in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner deinen ihr euch euer tu te toi ton ta tes vous "
    "votre vos tú ti tus usted ustedes vosotros".split())
STEM = 5
NEAR = 5
FEATURES = ["word_hits", "word_density", "stem_density", "distinct_hits", "near_second_person", "second_person_rate",
            "capital_rate", "shouted_rate", "exclamation_rate", "punctuation_rate", "obfuscation_rate",
            "revealed_density"]


def text_features(text: str | None, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """Values of ``FEATURES`` for one text; zeros for a null or empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    tokens = WORD.findall(text)
    low = [t.lower() for t in tokens]
    n, chars = max(len(tokens), 1), len(text)
    hits = [i for i, t in enumerate(low) if t in words]
    stem_hits = sum(t[:STEM] in stems for t in low)
    persons = [i for i, t in enumerate(low) if t in SECOND_PERSON]
    near = 0
    if hits and persons:
        said = set(persons)
        near = sum(any(j in said for j in range(i - NEAR, i + NEAR + 1)) for i in hits)
    odd = OBFUSCATED.findall(text)
    revealed = sum(re.sub(r"[ .\-_*#%]", "", t.translate(LOOKALIKE)).lower() in words
                   for t in text.split() if not t.isalpha()) if odd else 0
    capitals = sum(map(str.isupper, (t[0] for t in tokens)))
    shouted = sum(len(t) > 2 and t.isupper() for t in tokens)
    marks = text.count("!") + text.count("?")
    punctuation = marks + sum(text.count(c) for c in ".,;:*#$%&|<>")
    return [min(len(hits), 20), math.sqrt(len(hits) / n), math.sqrt(stem_hits / n), len({low[i] for i in hits}),
            near / n * 100, len(persons) / n, capitals / n, shouted / n, marks / chars, punctuation / chars,
            len(odd) / n, revealed / n * 100]


def learned_lexicon(texts: DataFrame, min_texts: int = 5, ratio: float = 8.0) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings of ``texts`` (``text``, ``label``) that occur
    in at least ``min_texts`` toxic texts and, relative to the number of texts,
    ``ratio`` times as often in toxic texts as in others."""
    ship_package(texts.sparkSession)

    @F.pandas_udf("array<string>")
    def distinct_words(found: pd.Series) -> pd.Series:
        return pd.Series([sorted({w.lower() for w in WORD.findall(t)}) for t in found], dtype=object)

    size = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_other = max(size.get(1, 0), 1), max(size.get(0, 0), 1)
    stems = F.array_distinct(F.transform(F.filter("words", lambda w: F.length(w) >= STEM), lambda w: F.substring(w, 1, STEM)))
    terms = (F.transform("words", lambda w: F.struct(F.lit(False).alias("stem"), w.alias("term"))),
             F.transform(stems, lambda w: F.struct(F.lit(True).alias("stem"), w.alias("term"))))
    counts = (texts.select("label", distinct_words("text").alias("words")).select("label", F.inline(F.concat(*terms)))
              .groupBy("stem", "term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")))
    telling = counts.where((F.col("toxic") >= min_texts) & (F.col("toxic") / n_toxic >= ratio * (F.col("other") + 0.5) / n_other)).collect()
    return tuple(frozenset(r.term for r in telling if r.stem == stem) for stem in (False, True))


@dataclass
class ToxicityModel:
    words: frozenset[str]
    stems: frozenset[str]
    trees: GBTClassificationModel | None
    steps: list[tuple[float, float]]
    """Calibrated scores: (margin of the trees, probability), ascending."""

    def features(self, spark: SparkSession, text: Column) -> Column:
        ship_package(spark)
        words, stems = self.words, self.stems

        @F.pandas_udf("array<double>")
        def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([text_features(t, words, stems) for t in batch], dtype=object)

        return of(text)

    def calibrated(self, margin: Column) -> Column:
        """The probability at ``margin``, linear between calibration steps."""
        steps = self.steps
        low = F.lit(steps[0][1])
        for (x0, y0), (x1, y1) in zip(steps, steps[1:]):
            slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
            low = F.when(margin >= x0, y0 + (F.least(margin, F.lit(x1)) - x0) * slope).otherwise(low)
        return F.when(margin >= steps[-1][0], F.lit(steps[-1][1])).otherwise(low)

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """Add the calibrated probability that a text is toxic. Null and
        empty texts are scored like any text without findings. A column of
        the same name is replaced."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.steps[0][1]))
        rows = docs.select(F.struct(*map(named, docs.columns)).alias("row"), self.features(docs.sparkSession, named(text_col)).alias("x"))
        scored = self.trees.transform(rows.withColumn("features", array_to_vector("x")))
        margin = vector_to_array("rawPrediction")[1]
        others = [F.col(f"row.`{c}`") for c in docs.columns if c != name]
        return (scored.select("row", margin.alias("margin"))
                .select(*others, self.calibrated(F.col("margin")).alias(name)))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 12_000,
        trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Learn from labelled texts.

    About ``max_rows`` different texts are used, chosen by their hash, so the
    choice depends neither on the order nor on the partitioning of the rows. A
    repeated text is one row that weighs as much as its copies. Of the texts, a
    half teaches the lexicon, a third the trees and the rest the calibration,
    so that no part is judged on what it has seen. Rows without label or text
    are passed over. When only one label occurs, every text gets the share of
    that label."""
    spark = labelled.sparkSession
    text, label = named(text_col), named(label_col).cast("int")
    rows = (labelled.where(text.isNotNull() & label.isin(0, 1))
            .select(text.alias("text"), label.alias("label"), F.xxhash64(text).alias("ord")))

    def sample(share: float) -> DataFrame:
        return rows.where(F.pmod("ord", F.lit(1_000_003)) < int(1_000_003 * share) + 1)

    share = min(1.0, max_rows / max(rows.count(), 1))
    if share < 1:
        # Texts are fewer than rows where some are repeated. How many there are
        # is told by a part of the hashes, which needs no other texts.
        share = min(1.0, share * max_rows / max(sample(share).select("ord").distinct().count(), 1))
    picked = stored(sample(share).groupBy("ord", "label").agg(F.any_value("text").alias("text"), F.count("*").cast("double").alias("weight"))
                    .withColumn("use", F.pmod(F.shiftright("ord", 20), F.lit(6))), "toxicity-texts")
    model = ToxicityModel(*learned_lexicon(picked.where("use < 3")), None, [(0.0, 0.0)])
    table = stored(picked.where("use >= 3").select("use", "weight", F.col("label").cast("double").alias("label"),
                                                   array_to_vector(model.features(spark, F.col("text"))).alias("features")), "toxicity-features")
    counts = {r.label: r["count"] for r in table.where("use < 5").groupBy("label").count().collect()}
    if len(counts) < 2:
        model.steps = [(0.0, 1.0 if 1.0 in counts else 0.0)]
        return model
    model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, weightCol="weight").fit(table.where("use < 5"))
    held = model.trees.transform(table.where("use = 5")).select(vector_to_array("rawPrediction")[1].alias("margin"), "label", "weight")
    curve = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(held.unionByName(
        # One row of either kind at the ends keeps the scores within reach of 0 and 1.
        spark.createDataFrame([(-3.0, 0.0, 1.0), (3.0, 1.0, 1.0)], held.schema)))
    model.steps = list(zip(map(float, curve.boundaries), map(float, curve.predictions)))
    return model
