"""Jobs over a tables folder, one for each text operator.

Each job reads its whole table, applies the operator with its production
settings and returns one compact row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterbalance.llm import (
    contamination, language, licenses, main_text, near_duplicates, neighbours, packed_signatures, packing,
    quality, repeats, secrets)
from waterbalance.sources.tables import table_path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    overlap = contamination.benchmark_overlap(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    found = read_table(spark, sf_dir, "documents").select("doc_id", overlap.alias("o"))
    counted = found.select("doc_id", "o.n_words", contamination.hit_words(F.col("o")).alias("n_hit"), "o.items")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def held_out() -> Column:
    """Whether a document is kept apart from every fit: a third of them, by a
    checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("s"))

    def of(*kinds: str) -> Column:
        return F.filter("s", lambda x: x["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(secrets.span_list(of(*secrets.KINDS[:3])), 256).alias("base_sha256"),
        secrets.span_list(F.col("s")).alias("spans"))


def fit_document_languages(spark: SparkSession, sf_dir: str) -> language.LanguageModel:
    """Language model of the documents that are not held out."""
    return language.fit_languages(read_table(spark, sf_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document and its share of the words."""
    found = language.languages("text", fit_document_languages(spark, sf_dir), spark)
    return (read_table(spark, sf_dir, "documents")
            .select("doc_id", held_out().alias("held_out"), found.alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.share").alias("score"),
                    "l.mixture"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return (read_table(spark, sf_dir, "pages")
            .select("page_id", "url", main_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of 2048 tokens.

    The tokenizer file is looked up in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones not held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = quality.sample_labels(
        read_table(spark, sf_dir, "labels").where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # bounded by the sample size
    score = quality.quality_score("text", quality.fit_quality(labelled), spark)
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that repeat."""
    kept = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document under near-duplicate links on word pairs."""
    return packed_signatures.duplicate_components(read_table(spark, sf_dir, "documents"))
