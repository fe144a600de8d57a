import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barledger.llm import packing, queries
from barledger.llm.crf import ChainModel
from barledger.llm.packing import pack_documents, plan_sequences
from barledger.llm.quality_classifier import quality_scores
from barledger.llm.quality_rules import apply_quality_rules, fit_line_model
from barledger.llm.samples import held_out
from barledger.llm.toxicity import toxicity_scores


def test_chain_equals_enumeration():
    rng = np.random.default_rng(3)
    model = ChainModel(rng.normal(size=6), rng.normal(size=(2, 2)), rng.normal(size=2))
    features, starts = rng.integers(0, 6, (40, 2)), np.array([0, 7, 8, 20, 31])
    p, best = model.marginals(features, starts), model.best_path(features, starts)
    for a, b in zip(starts, [*starts[1:], 40]):
        score = model.weights[features[a:b]].sum(axis=1)
        paths = np.array(list(itertools.product([0, 1], repeat=b - a)))
        value = model.first[paths[:, 0]] + paths @ score + model.pairs[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weight = np.exp(value - value.max())
        assert np.allclose(p[a:b], weight @ paths / weight.sum())
        assert (best[a:b] == paths[value.argmax()]).all()


def test_plan_places_every_piece_and_is_tight():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 4097, 600), rng.integers(1, 50, 600))}
    placed = defaultdict(int)
    sequences = 0
    for n, lengths in plan_sequences(counts):
        assert sum(lengths) <= 4096
        sequences += n
        for length in lengths:
            placed[length] += n
    assert placed == counts
    # No two pieces longer than half a sequence share one.
    alone = sum(c for n, c in counts.items() if n > 2048)
    assert sequences <= 1.03 * max(alone, sum(n * c for n, c in counts.items()) / 4096)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, capacity=64).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            row, part = pieces.pop((doc.doc_id, piece)), ids[at : at + 64]
            assert (row.start, row.length, row.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert pack_documents(docs.where("false"), path).count() == 0


@pytest.mark.parametrize("scores, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_held_out_accuracy(spark, data_dir, docs, scores, label):
    folder = os.path.join(data_dir, "sf0.01")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = scores(texts, labels).where("held_out").join(labels, "doc_id")
    assert found.where(f"predicted = {label}").count() >= 0.9 * found.count()
    odd = scores(docs, labels.where("false")).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_quality_rules_on_odd_texts(spark, data_dir, docs):
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    rows = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect()}
    assert (rows[3].n_words, rows[3].base_failed, rows[3].kept) == (0, True, False)
    assert (rows[10].n_dup_lines, rows[10].n_repeat_words) == (1, 18)
    assert (rows[11].n_words, rows[11].n_repeat_words, rows[11].base_failed) == (3000, 3000, True)


def test_lines_of_half_good_documents(spark, data_dir):
    """Held-out good and bad documents joined to one: the share of content is that of the good one."""
    texts, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    known = texts.join(labels.where(held_out()), "doc_id").where("length(text) > 200").orderBy("doc_id").collect()
    good, bad = ([r.text for r in known if r.quality == k] for k in (1, 0))
    size = lambda text: len("".join(text.split()))
    pairs = list(zip(good, bad))
    joined = [(i, "\n".join(p if i % 2 else p[::-1])) for i, p in enumerate(pairs)]
    # A model that has seen the labelled documents judges texts that are not among them.
    model = fit_line_model(texts, labels)
    rows = apply_quality_rules(spark.createDataFrame(joined, "doc_id long, text string"), model=model).collect()
    errors = [abs(r.content_share - size(pairs[r.doc_id][0]) / (size(pairs[r.doc_id][0]) + size(pairs[r.doc_id][1]))) for r in rows]
    assert len(errors) > 50 and np.mean(errors) < 0.05


def test_words_of_a_large_block_are_looked_up_at_once(monkeypatch):
    looked_up = []

    class Tokens:
        def encode(self, texts):
            looked_up.append(len(texts))
            return [np.zeros(3, np.uint32)] * len(texts)

    class Docs:
        def select(self, *columns):
            return self

        def mapInArrow(self, cut, schema):
            texts = ["word " * 100_000] * 6
            return list(cut(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(6)), "text": texts})])))

    monkeypatch.setitem(packing._tokens, "made up", Tokens())
    (pieces,) = packing.token_pieces(Docs(), "made up")
    assert looked_up == [6]
    assert pieces.column("length").to_pylist() == [4] * 6
