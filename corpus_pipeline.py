"""The corpus pipeline: stored documents in, packed training sequences out.

Each stage is a function of ``(spark, docs, folder)`` and works on everything its predecessor kept.  All but the last
return the columns of ``documents``.  ``folder`` holds the stored tables that a stage may learn from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm.common import read_table
from gridpulse.llm.jaccard_join import keep_one_per_class
from gridpulse.llm.mixing import TARGETS, apply_mixture, label_domains
from gridpulse.llm.packing import pack_documents
from gridpulse.llm.quality_rules import keep_good
from gridpulse.llm.secret_scan import redact_secrets
from gridpulse.session import run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Texts that a Python worker gets at once.  With Spark's 10,000, a worker holds all texts of its task several times over.
BATCH_TEXTS = 500


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` on a session that hands texts to Python workers in small batches."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, folder)

    return bounded


@in_small_batches
def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail the quality rules, or are outliers for their language and source, go."""
    return keep_good(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies stays."""
    return keep_one_per_class(docs)


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document stays; secrets in it are replaced by a placeholder."""
    return redact_secrets(docs)


@in_small_batches
def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are kept at the rates that bring toxic and poor text down to their target weights."""
    return apply_mixture(docs, label_domains(read_table(spark, folder, "labels")), TARGETS)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, one row per piece of a document."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again by the next stage."""
    out, docs = run_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
