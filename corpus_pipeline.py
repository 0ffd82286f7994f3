"""Stages that turn a document table into tokens for training.

``STAGES`` lists them in order.  Each takes (spark, documents, folder of the
tables) and decides for all documents that the one before it kept.  What a
stage returns is written and read again before the next one starts, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe, contamination, jaccard, queries, secrets, toxicity
from shoplake.llm.common import broadcast_few, read, unused_name
from shoplake.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = queries.toxicity_model(docs, read(spark, sf_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity.score(docs, model, output=score).where(F.col(score) < queries.TOXIC_FROM).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares
    four fifths of its five-word n-grams."""
    groups = jaccard.similar_groups(docs, percent=80, n=5)
    copies = (groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
              .where("not first").select("doc_id").checkpoint())
    return docs.where("doc_id is not null").join(broadcast_few(copies), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, in place of its text."""
    return byte_bpe.encode(docs, os.environ["TOKENIZER_DIR"], offsets=False, keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
