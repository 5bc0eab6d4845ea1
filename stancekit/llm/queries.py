"""Corpus preparation jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.llm import (addresses, benchmarks, copies, infilling, licenses, likelihood, lines, mixing, privacy, quality,
                           search, toxicity, vectors)
from stancekit.session import read_table

#: Rules on hosts and paths; the longest that fits decides.
ADDRESS_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, so it can be masked before training."""
    return privacy.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, by address rules and a list of addresses that trap crawlers."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return addresses.filter_pages(pages, ADDRESS_RULES, addresses.crawl_traps(pages)).drop("url")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which license notices each document carries."""
    return licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("source", "text")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a subword model of the corpus."""
    return likelihood.score_likelihood(read_table(spark, folder, "documents"), likelihood.default_vocabulary())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmarks.mark_benchmark_passages(docs, read_table(spark, folder, "benchmark")).drop("text")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """How severe the abuse in each document is, and which documents to reject."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_from_labels(docs, read_table(spark, folder, "labels"))
    return toxicity.grade_severity(docs, model).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near-copies of each other."""
    return copies.group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat, exactly or nearly, earlier ones of the corpus."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embedding vectors are near-duplicates of others with the same label."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to look for leaks and for related material."""
    return search.top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model that never sees the labels of a third of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_from_labels(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality.judge_quality(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document as rearranged for fill-in-the-middle training, and put together again."""
    made = infilling.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
