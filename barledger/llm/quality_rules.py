"""Keep or reject documents by counts and by the share of their lines that is content.

A linear-chain conditional random field labels each line as content or
boilerplate from its make-up: symbols, capitals, length, punctuation, repetition
and place. It learns from documents of known quality, whose lines take over the
document's label. Most of them are joined to longer texts first, in which content
and boilerplate alternate, so that the model learns where one gives way to the
other. Viterbi decoding gives the best labels of a whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barledger.llm.crf import ChainModel, fit
from barledger.llm.samples import labelled_texts
from barledger.llm.text_statistics import class_counts, document_statistics
from barledger.llm.words import TextBlock, Words, blocks

#: Labelled documents of each class that the line model is fitted on, at most.
SAMPLE_PER_CLASS = 1500
MIN_WORDS = 20
#: Percent of words in repeated windows from which on a document fails.
MAX_REPEATED = 30
#: Share of a document's non-space characters that must lie in content lines.
MIN_CONTENT = 0.5

_LEVELS = np.array([0.0, 0.005, 0.02, 0.05, 0.1, 0.2, 0.5])
_SHARES = ("symbols", "upper", "digits", "shouts", "bars", "sentence_ends", "commas", "space")
_COLUMNS = len(_SHARES) + 4
FEATURES = _COLUMNS * 16


def _line_features(lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every line, and its non-space characters."""
    # Bounds of lines and of the breaks between them alternate.
    counts = {k: v[::2] for k, v in class_counts(lines.data, np.column_stack([lines.start, lines.end]).reshape(-1)).items()} if len(lines) else {}
    if not counts:
        return np.zeros((0, _COLUMNS), np.int64), np.zeros(0, np.int64)
    size = np.maximum(counts["characters"], 1)
    columns = [np.searchsorted(_LEVELS, counts[k] / size, side="left") for k in _SHARES]
    columns.append(np.minimum(np.log2(size).astype(np.int64), 15))
    columns.append(lines.repeats.astype(np.int64))
    columns.append(np.isin(lines.data[lines.end - 1], list(b".!?")).astype(np.int64))
    # How near a line is to the top and to the bottom of its document.
    row, at = lines.rows(), np.arange(len(lines))
    columns.append(np.minimum(at - lines.first[row], 3) * 4 + np.minimum(lines.first[row + 1] - 1 - at, 3))
    return np.column_stack(columns) + np.arange(_COLUMNS) * 16, counts["characters"] - counts["space"]


def _starts(lines: Words) -> np.ndarray:
    return lines.first[:-1][np.diff(lines.first) > 0]


def joined_texts(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts joined by line breaks, one, two and three at a time in a mixed but fixed order.

    Also returns where each original text starts in the bytes of all joined
    ones, and its label, both in the new order.
    """
    order = np.random.default_rng(7).permutation(len(texts))
    joined, starts, size, at = [], [], 0, 0
    while at < len(order):
        part = [texts[i] for i in order[at : at + 1 + len(joined) % 3]]
        for i, text in enumerate(part):
            starts.append(size)
            size += len(text.encode()) + (i < len(part) - 1)
        joined.append("\n".join(part))
        at += len(part)
    return joined, np.array(starts, np.int64), labels[order]


def fit_line_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ChainModel:
    """Fit on the lines of at most ``per_class`` good and as many bad documents."""
    texts, good = labelled_texts(docs, labels, "quality", per_class)
    joined, starts, good = joined_texts(texts.to_pylist(), good)
    _, lines = document_statistics(TextBlock(pa.array(joined, pa.large_string())))
    features, _ = _line_features(lines)
    source = np.searchsorted(starts, lines.start, side="right") - 1
    return fit(features, _starts(lines), good[source], FEATURES)


def apply_quality_rules(docs: DataFrame, labels: DataFrame | None = None, model: ChainModel | None = None) -> DataFrame:
    """Judge every document: its counts, whether it fails on them, and whether it is kept.

    The line model is ``model``, or else fitted on ``docs`` with ``labels``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and content_share. Null and empty texts have no words and
    fail. Other columns of ``docs`` are ignored; an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_line_model(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            counts, lines = document_statistics(TextBlock(batch.column("text")))
            features, size = _line_features(lines)
            content = shared.value.best_path(features, _starts(lines))
            total = lambda v: np.bincount(lines.rows(), v, batch.num_rows)
            share = total(size * content) / np.maximum(total(size), 1)
            failed = (counts["words"] < MIN_WORDS) | (100 * counts["repeat_words"] > MAX_REPEATED * counts["words"])
            names = ["words", "word_characters", "symbols", "repeat_lines", "repeat_words"]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    *[pa.array(counts[k].astype(np.int64)) for k in names],
                    pa.array(failed),
                    pa.array(~failed & (share >= MIN_CONTENT)),
                    pa.array(share),
                ],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, content_share double",
    )
