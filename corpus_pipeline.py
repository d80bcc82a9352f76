"""Turn a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
works on all that the step before kept; all but the last return documents with
the columns they came with. ``data_dir`` holds ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import line_dedup, near_dedup, packing, pii, toxicity
from blotter.llm.storage import broadcast_up_to, stored


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, if they count characters, a new count."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(kind))
    return changed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't likelier toxic than not."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.select("doc_id", "toxic"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["predicted"] == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, which share four in five of
    their 5-word shingles: scattered edits make a document of its own. Of rows
    that repeat an id, only those with near-duplicate texts are a group."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("row"), "text")
    count, distinct = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if distinct < count:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_dedup.near_duplicates(rows, "row", width=5)
    dropped = stored(groups.where("not kept").select(F.col("id").alias("row")), "dropped")
    return rows.join(broadcast_up_to(dropped), "row", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines and passages that earlier ones hold."""
    cut = line_dedup.remove_repeats(docs.select("*"))
    return _with_text(cut.drop("removed"), F.col("text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(docs, pii.personal_data(F.col("text"), pii.fit_field(docs))["masked"])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
