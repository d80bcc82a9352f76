"""The corpus jobs over the tables of a data folder.

Each takes a session and the folder that holds ``documents``, ``labels`` and
``embeddings`` (``<folder>/<name>.parquet``), applies one operator to the whole
table and returns a narrow summary of what it found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import best_fit, byte_bpe, cover_tree, language, line_dedup, manifest, near_dedup, ngram_lm, packing, phrases, pii, quality, toxicity
from blotter.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fold from 0 that depends on the document id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    labels = _table(spark, data_dir, "labels")
    judged = quality.quality_rules(_table(spark, data_dir, "documents"), labels.where("quality = 1").select("doc_id"))
    return judged.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.fit_field(docs)).alias("found")).select("doc_id", "found.spans")
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines and passages of earlier ones."""
    return line_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text
    that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine folds in ten."""
    docs = _table(spark, data_dir, "documents")
    model = ngram_lm.fit_language_model(docs.where(_fold(10) != 0))
    scores = ngram_lm.score_texts(docs, model).withColumnRenamed("id", "doc_id")
    return scores.withColumn("held_out", _fold(10) == 0).withColumn("train_tokens", F.lit(model.total).cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, with the examples it is like."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0).select("doc_id", "toxic"))
    judged = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three folds in four."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(_fold(4) != 2))
    judged = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.*")


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to."""
    return cover_tree.similar_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests that vouch for each document, and whether they expose a change.

    For every seventh document, picked by its id, the manifest is held against
    a copy with one more character counted; the others are held against
    themselves.
    """
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    counted = F.when(_fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = manifest.leaf_digest(*(counted if name == "n_chars" else F.col(name) for name in fields))
    docs = docs.withColumn("received_leaf", F.when((_fold(7) == 0) & F.col("n_chars").isNotNull(), received))
    found = manifest.build_manifest(docs, fields, "lang", keep=["received_leaf"])
    folded = found.withColumn("folded_root", manifest.fold(F.coalesce("received_leaf", "leaf"), F.col("path")))
    return folded.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in sequences that hold documents whole."""
    return best_fit.pack_whole(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that are bound together most."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
