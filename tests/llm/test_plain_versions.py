"""Counting operators against plain versions that follow their definitions word by word."""

import hashlib
import os
import re

import pytest

from barledger.llm.decontamination import contamination_report
from barledger.llm.licenses import scan_licenses
from barledger.llm.quality_rules import apply_quality_rules
from barledger.llm.samples import held_out
from barledger.llm.toxicity import toxicity_scores

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def letter_words(text):
    return LETTERS.findall((text or "").translate(LOWER))


def line_and_word_counts(text):
    words = SPACED.findall(text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    again = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        copies += line in seen and bool(SPACED.search(line))
        seen.add(line)
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again), failed


def shared_with(items, text):
    """``items`` maps a window of words to the ids of the items that hold it."""
    words, hit, found = letter_words(text), set(), set()
    for size in {len(w) for w in items}:
        for i in range(len(words) - size + 1):
            ids = items.get(tuple(words[i : i + size]))
            if ids:
                hit.update(range(i, i + size))
                found |= ids
    names = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(words), len(hit), len(found), names, bool(hit)


def licence_phrases(text):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    words, places, labels = letter_words(text), [], set()
    for phrase, label in phrases.items():
        part = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(part)] == part]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, request.param, f"{name}.parquet"))
    docs = read("documents")
    return docs, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, read


def _same(found, expected):
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows == expected


def test_counts_of_lines_and_words(tables):
    docs, texts, read = tables
    found = apply_quality_rules(docs, read("labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    _same(found.select(*columns), {i: line_and_word_counts(t or "") for i, t in texts.items()})


def test_benchmark_windows(tables):
    docs, texts, read = tables
    benchmark, items = read("benchmark"), {}
    for r in benchmark.collect():
        words = letter_words(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            items.setdefault(tuple(words[i : i + 10]), set()).add(r.item_id)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    _same(contamination_report(docs, benchmark).select(*columns), {i: shared_with(items, t) for i, t in texts.items()})


def test_licence_phrases(tables):
    docs, texts, _ = tables
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    _same(scan_licenses(docs).select(*columns), {i: licence_phrases(t) for i, t in texts.items()})


def test_toxic_documents_are_found(spark, data_dir):
    """Most documents are clean, so accuracy alone would not show missed ones."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    rows = toxicity_scores(docs, labels).join(labels.where(held_out()), "doc_id").select("predicted", "toxic").collect()
    toxic, called = sum(r.toxic == 1 for r in rows), sum(r.predicted == 1 for r in rows)
    both = sum(r.toxic == 1 and r.predicted == 1 for r in rows)
    print(len(rows), toxic, called, both)
    assert toxic > 50 and both >= 0.9 * toxic and both >= 0.9 * called
