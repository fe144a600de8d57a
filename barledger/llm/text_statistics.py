"""Counts over documents and lines, for whole columns of text at once."""

from __future__ import annotations

import numpy as np

from barledger.llm.words import SPACED, TextBlock, Words, mix, window_hashes

_BYTES = np.arange(256)
#: Words of the windows whose repetition within a text is counted.
WINDOW_WORDS = 8
#: Classes of bytes to count. Non-ASCII letters count as lower case.
CLASSES = {
    "characters": (_BYTES & 0xC0) != 0x80,
    "space": ~SPACED,
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "letters": ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 0xC0),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_ends": np.isin(_BYTES, list(b".!?")),
    "shouts": _BYTES == ord("!"),
    "bars": _BYTES == ord("|"),
    "commas": np.isin(_BYTES, list(b",;:")),
}


def class_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Bytes of each class in every ``data[bounds[i]:bounds[i + 1]]``."""
    out = {}
    for name, members in CLASSES.items():
        sums = np.zeros(len(data) + 1, np.int32 if len(data) < 2**31 else np.int64)
        np.cumsum(members[data], out=sums[1:])
        out[name] = np.diff(sums[bounds])
    return out


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal any other, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    any_other[order] = same[:-1] | same[1:]
    earlier[order] = same[:-1]
    return any_other, earlier


def _within(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(keys + rows.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def document_statistics(block: TextBlock) -> tuple[dict[str, np.ndarray], Words]:
    """Whole-text counts for every row of a block (not folded), and its non-empty lines."""
    n = len(block)
    out = class_counts(block.data, block.bounds)
    words, lines = block.words(SPACED), block.words(_BYTES != 10)
    out["words"] = np.diff(words.first)
    out["word_characters"] = out["characters"] - out["space"]

    hashes, rows = words.hashes(), words.rows()
    windows = window_hashes(hashes, WINDOW_WORDS)
    whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    twice, _ = repeated(_within(rows[whole], windows[whole]))
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, whole[twice], 1)
    np.add.at(depth, whole[twice] + WINDOW_WORDS, -1)
    out["repeat_words"] = np.bincount(rows[np.cumsum(depth)[:-1] > 0], minlength=n)
    _, earlier = repeated(_within(rows, hashes))
    out["distinct_words"] = np.bincount(rows[~earlier], minlength=n)

    # Lines without a word count neither as lines nor as repeats.
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_rows = lines.rows()
    _, lines.repeats = repeated(_within(line_rows, lines.hashes()))
    lines.repeats &= has_word
    out["lines"] = np.bincount(line_rows[has_word], minlength=n)
    out["repeat_lines"] = np.bincount(line_rows[lines.repeats], minlength=n)
    return out, lines
