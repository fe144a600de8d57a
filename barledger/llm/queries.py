"""The corpus operators applied to whole tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barledger.llm import (
    decontamination,
    licenses,
    near_duplicates,
    near_vectors,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_text,
    spelling_variants,
    toxicity,
    url_filter,
)
from barledger.tables import load


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer that sequences are packed for, in ``folder`` or $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    return repeated_text.remove_repeated_text(load(spark, tables_dir, "documents"), with_text=False)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity.toxicity_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that is kept."""
    return near_duplicates.near_duplicate_groups(load(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(load(spark, tables_dir, "pages"))


def quality_rules_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the keep or reject decision of every document."""
    return quality_rules.apply_quality_rules(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(load(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_file())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    return decontamination.contamination_report(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_classifier.quality_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors each vector is linked with, and its group."""
    return near_vectors.vector_links(load(spark, tables_dir, "embeddings"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def spelling_variants_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common form of every word of the documents, some of which were given typing slips."""
    words = spelling_variants.word_counts(spelling_variants.with_typing_slips(load(spark, tables_dir, "documents")))
    return spelling_variants.group_variants(words)
