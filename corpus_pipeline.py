"""Turn raw documents into a training mix.

Toxic documents go, lines that repeat go, one of each group of near-copies
stays, documents with benchmark passages go, and the sources are mixed to
their target weights. Every stage takes (spark, docs, folder) and returns the
documents for the next one; ``run`` stores them in between, so a stage starts
from written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.llm import benchmarks, copies, lines, mixing, toxicity
from stancekit.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the severity model rejects."""
    model = toxicity.fit_from_labels(docs, read_table(spark, folder, "labels"))
    # Grading replaces columns that have the names of its own; under other names all of them pass, each once.
    plain = [f"_{i}" for i in range(len(docs.columns))]
    kept = toxicity.grade_severity(docs.toDF(*plain), model, text=plain[docs.columns.index("text")]).where("not rejected")
    return kept.select(*plain).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each repeated line only where it stands first.

    A document that loses all its lines is a copy of earlier ones and goes; one
    that was blank before stays as it is, like null texts.
    """
    cleaned = lines.drop_repeated_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\s]"))
    length = F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies: texts that have 80 % of their five-word shingles in common."""
    return copies.one_of_each(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that repeat benchmark passages."""
    return benchmarks.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered by ``copy``."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns, "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
