"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, then all but one of each group of near duplicates, then text
that repeats earlier text, then documents that hold benchmark passages. What is
left is packed into sequences. Every stage is written as Parquet before the next
one reads it, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barledger.llm.decontamination import drop_contaminated
from barledger.llm.near_duplicates import drop_near_duplicates
from barledger.llm.packing import pack_documents
from barledger.llm.queries import tokenizer_file
from barledger.llm.repeated_text import drop_repeated_text
from barledger.llm.storage import StagedTables
from barledger.llm.toxicity import drop_toxic
from barledger.tables import load


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, load(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeated_text(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    tables = StagedTables(spark, "corpus-pipeline")
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, tables_dir))
    return docs
