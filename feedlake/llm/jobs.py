"""Jobs over a folder of tables, one per operator of this package. Each takes
a session and the folder and returns the result for all rows."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontaminate, language, lines, passages, phrases, pseudonyms, quality, sharding, simhash, toxicity, warc, whitening
from feedlake.llm.bpe import BytePairCoder
from feedlake.session import scratch_path
from feedlake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out() -> Column:
    """A fifth of the documents, by their id, teaches nothing and measures
    how well a model does on new texts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from 0 to 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out()).join(labels, "doc_id"))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document, and whether to keep it."""
    verdicts = quality.judged(read_table(spark, folder, "documents"))
    return verdicts.select(F.col("doc.id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", "kept", "words_left")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that stand elsewhere before."""
    found = lines.repeated_lines(read_table(spark, folder, "documents"))
    return found.select(F.col("doc.id").alias("doc_id"), F.size("copies").alias("n_copies"), "copies")


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the
    text decoded from them. TOKENIZER_DIR names the folder of tokenizers."""
    coder = BytePairCoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = read_table(spark, folder, "documents").select("doc_id", coder.round_trip(F.col("text")).alias("t"))
    return docs.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("t.text", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it is clear."""
    docs = read_table(spark, folder, "documents")
    dictionaries = language.language_dictionaries(docs.where(~held_out()))
    found = language.predicted_language(F.col("text"), dictionaries, docs)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.reliable")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = simhash.near_copy_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("doc.id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first.id").alias("component_id"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell what each page
    became."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.nullif(F.split_part(name, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    response = F.col("type") == "response"
    return warc.read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.when(response, warc.base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Documents with pseudonyms in place of personal data. Equal values get
    equal pseudonyms under one secret ``key``, by default that in PSEUDONYM_KEY.
    Without either, a new key is made that links values within this run only."""
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of the benchmark."""
    found = decontaminate.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("doc.id").alias("doc_id"), F.col("item").alias("item_id"), "start", "end", "edits")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it for each document."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in whitened form, one row for each of up to 16
    components."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows, "embedding")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    found = rows.select("vec_id", model.transform(F.col("embedding")).alias("w")).where("w is not null")
    return (found.select("vec_id", F.expr("try_cast(w.deviation as long)").alias("deviation"), F.posexplode("w.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere
    too, and a digest of the others."""
    kept = passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select(F.col("doc.id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
