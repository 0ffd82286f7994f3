"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (byte_bpe, contamination, html_text, jaccard, licenses, mixing, neighbours, repeats, resampling, secrets,
                          spelling, toxicity)
from shoplake.llm.common import read

TOXIC_FROM = 0.7


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return contamination.contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def held_out_rows() -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(toxicity.training_rows(docs, labels, ~held_out_rows()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    docs = read(spark, sf_dir, "documents")
    held_out = held_out_rows()
    model = toxicity_model(docs, read(spark, sf_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model, output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word n-grams."""
    return jaccard.similar_groups(read(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, sf_dir, "pages")
    texts = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.fit_weights(pages), output="text")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document by kind and place."""
    return secrets.report(read(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return byte_bpe.round_trip(read(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.find_licenses(read(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 repeated bytes."""
    found = repeats.remove_repeats(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark, and the twentieth drawn by it."""
    return resampling.resample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document gives to a mix whose sources weigh 5, 2, 1 and so on."""
    mixed = mixing.mix(read(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of the documents with the common word that each is a variant of."""
    return spelling.spelling_variants(read(spark, sf_dir, "documents"))
