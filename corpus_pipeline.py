"""Prepare a document table for training a language model.

Each stage takes the documents that the one before kept and returns them with
the columns of `documents`, the last one with token ids. `run` applies all of
them, with a Parquet table after each stage, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import bpe, contamination, secrets, shingle_join, texts, toxicity
from retention.sources import lake


def _apart(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one value, so that no added column meets one of theirs."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"), "text")


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*("text" if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model trained on the labelled ones. Null texts stay."""
    model = toxicity.train(toxicity.training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return _together(toxicity.score_texts(_apart(docs), model).where("score < 0.5 or text is null"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: one with the smallest id, or without an id if no row of the class has one.

    An id may come with several texts; each counts for itself. Documents without
    words are no duplicates, but rows that repeat an id with its text are one document.
    """
    name = F.struct(F.col("rest.doc_id").isNull().alias("unnamed"), F.col("rest.doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))
    rows = _apart(docs).withColumn("row", F.xxhash64(name))
    classes = texts.pinned(shingle_join.shingle_components(_apart(docs).select(name.alias("name"), "text"), "name"))
    kept = texts.with_ids(rows, classes.where("name <> component_id").select(F.xxhash64("name").alias("row")).distinct(), "row", "left_anti")
    again = texts.pinned(classes.where("name = component_id and (n_shingles > 0 or not name.unnamed)").groupBy(F.xxhash64("name").alias("row")).count().where("count > 1").select("row"))
    if not again.isEmpty():
        kept = texts.with_ids(kept, again, "row", "left_anti").unionByName(texts.with_ids(kept, again, "row").dropDuplicates(["row"]))
    return _together(kept, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth."""
    found = contamination.find_passages(_apart(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _together(found.where(~contamination.contaminated()), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and n_chars, where there is one, counted anew."""
    network = secrets.train(secrets.labelled_findings(texts.sample_of(docs, "doc_id", secrets.TRAINING_TEXTS)))
    masked = secrets.without_secrets(secrets.find_secrets(_apart(docs), network))
    if "n_chars" in docs.columns:
        count = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("rest", F.col("rest").withField("n_chars", count))
    return _together(masked, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, their number, and whether decoding them gives back its text."""
    return bpe.encode_texts(docs, keep=["doc_id"]).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "intact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each run writes into a folder of its own."""
    folder = f"{lake.workspace(spark, 'corpus', data_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
