"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, words do not. Training first labels words: in a toxic
document, a word counts as toxic if it, or its first letters, occur in far more
toxic than clean documents. A chain model with the word and its beginnings as
features is fitted to these labelled words. When scoring, forward-backward gives
every word its probability of being toxic; a logistic function of the highest
and of the summed probabilities, fitted to the document labels, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.crf import ChainModel, fit, fit_logistic, logistic
from barledger.llm.samples import held_out, labelled_texts
from barledger.llm.words import LETTERS, TextBlock, Words, blocks, hash_spans

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 600
FEATURES = 1 << 18
_PREFIXES = (4, 5, 6)
_RESULT = "doc_id long, score double, toxic_spans array<struct<start:long,end:long,probability:double>>"


def _features(words: Words) -> np.ndarray:
    """Feature numbers of every word: the word itself and its first bytes."""
    columns = [words.hashes()]
    for n in _PREFIXES:
        columns.append(hash_spans(words.data, words.start, np.minimum(words.start + n, words.end)) + np.uint64(n))
    return np.column_stack([(c % np.uint64(FEATURES)).astype(np.int64) for c in columns])


def _starts(words: Words) -> np.ndarray:
    return words.first[:-1][np.diff(words.first) > 0]


def _summary(words: Words, p: np.ndarray) -> np.ndarray:
    """Per row: the highest log-odds of a word, and the expected number of toxic ones."""
    filled = np.diff(words.first) > 0
    out = np.zeros((len(filled), 2))
    out[:, 0] = -8
    if len(p):
        at = words.first[:-1][filled]
        p = np.clip(p, 3e-4, 1 - 3e-4)
        top = np.maximum.reduceat(p, at)
        out[filled, 0] = np.log(top / (1 - top))
        out[filled, 1] = np.log1p(np.add.reduceat(np.where(p > 0.1, p, 0), at))
    return out


@dataclass
class ToxicityModel:
    chain: ChainModel
    weights: np.ndarray


def _labelled_words(words: Words, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic rows are toxic, judged by how their features spread over rows."""
    rows = words.rows()
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    marked = np.zeros(len(words), bool)
    for column in features.T:
        pairs = np.unique(rows * FEATURES + column)
        of_toxic = toxic[pairs // FEATURES]
        in_toxic = np.bincount(pairs[of_toxic] % FEATURES, minlength=FEATURES)
        in_clean = np.bincount(pairs[~of_toxic] % FEATURES, minlength=FEATURES)
        lift = ((in_toxic + 0.5) / n_toxic) / ((in_clean + 0.5) / n_clean)
        marked |= ((in_toxic >= max(3, 0.01 * n_toxic)) & (lift >= 8))[column]
    return marked & toxic[rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean documents that are not held out."""
    texts, toxic = labelled_texts(docs, labels, "toxic", per_class)
    words = TextBlock(texts, fold=True).words(LETTERS)
    features = _features(words)
    chain = fit(features, _starts(words), _labelled_words(words, features, toxic == 1), FEATURES, rounds=40)
    summary = _summary(words, chain.marginals(features, _starts(words)))
    weights = fit_logistic(summary, toxic) if len(toxic) else np.array([1.0, 0.0, 0.0])
    return ToxicityModel(chain, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document: doc_id, score (0 to 1) and its toxic spans.

    A span is a run of words with a probability of 0.5 or more, as byte offsets
    in the UTF-8 text with their highest probability. Empty and null texts get
    the score of a text without any toxic word and no spans. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            words = TextBlock(batch.column("text"), fold=True).words(LETTERS)
            p = model.chain.marginals(_features(words), _starts(words))
            scores = logistic(_summary(words, p) @ model.weights[:-1] + model.weights[-1])
            base = TextBlock(batch.column("text")).bounds
            hits = np.flatnonzero(p >= 0.5)
            rows = np.searchsorted(words.first, hits, side="right") - 1
            new = np.ones(len(hits), bool)
            new[1:] = (hits[1:] != hits[:-1] + 1) | (rows[1:] != rows[:-1])
            at = np.flatnonzero(new)
            last = np.append(at[1:], len(hits)) - 1
            row = rows[at]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(words.start[hits[at]] - base[row]),
                    pa.array(words.end[hits[last]] - base[row]) if len(at) else pa.array([], pa.int64()),
                    pa.array(np.maximum.reduceat(p[hits], at) if len(at) else np.zeros(0)),
                ],
                ["start", "end", "probability"],
            )
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.ListArray.from_arrays(ends, spans)],
                ["doc_id", "score", "toxic_spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, _RESULT)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents with a model fitted on the labelled ones."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more, all columns kept."""
    rejected = toxicity_scores(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("__toxic")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["__toxic"], "left_anti")
