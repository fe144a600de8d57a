"""Document quality from boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.boosted_trees import Trees, fit_trees
from barledger.llm.samples import held_out, labelled_texts
from barledger.llm.text_statistics import document_statistics
from barledger.llm.words import TextBlock, blocks

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: Score from which a document counts as good.
GOOD = 0.3


def quality_features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; shares are 0 for empty and null texts."""
    s, _ = document_statistics(TextBlock(texts))
    characters, words = np.maximum(s["characters"], 1), np.maximum(s["words"], 1)
    per_character = [s[k] / characters for k in ("space", "symbols", "upper", "letters", "digits", "sentence_ends", "shouts", "bars", "commas")]
    return np.column_stack(
        [
            *per_character,
            np.log1p(s["words"]),
            s["word_characters"] / words,
            s["distinct_words"] / words,
            s["repeat_words"] / words,
            s["repeat_lines"] / np.maximum(s["lines"], 1),
            np.log1p(s["words"] / np.maximum(s["lines"], 1)),
            words / np.maximum(s["sentence_ends"], 1),
        ]
    )


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Trees:
    """Fit on at most ``per_class`` good and as many bad documents that are not held out."""
    texts, good = labelled_texts(docs, labels, "quality", per_class)
    share = labels.where(~held_out()).agg(F.avg("quality")).first()[0]
    return fit_trees(quality_features(texts), good, share)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is better), predicted.

    Empty and null texts are scored by their statistics, which are all 0. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            scores = shared.value.score(quality_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
