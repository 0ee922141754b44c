"""Prepare documents for language-model training, stage by stage.

Each stage works on what the one before it kept. ``run`` writes every stage's result to the shared folder and goes on from
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeqc.llm.bpe import default_ranks, encoded
from sondeqc.llm.common import table
from sondeqc.llm.decontaminate import leaks
from sondeqc.llm.quality import good_documents
from sondeqc.llm.simhash import near_duplicates
from sondeqc.llm.templates import without_recurring_lines
from sondeqc.session import new_run_dir


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are poor or abusive."""
    return good_documents(docs, table(spark, folder, "labels")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out whose template recurs across documents."""
    found = without_recurring_lines(docs)
    return found.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs, shingle=3, radius=3).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers) of each document."""
    return encoded(docs, default_ranks()).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_copies),
    ("benchmark leaks", without_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
