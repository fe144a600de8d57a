import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barledger.llm import near_vectors, ranked_search
from barledger.llm.near_vectors import vector_links
from barledger.llm.ranked_search import search
from barledger.llm.spelling_variants import group_variants, with_typing_slips, word_counts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- vectors ---


def expected_links(rows, cosine=0.95):
    """Number of links and smallest reachable id of every row, by comparing all pairs."""
    known = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _ in known])
    width = max(len(v) for _, v in known)
    m = np.array([list(v) + [0.0] * (width - len(v)) for _, v in known])
    m /= np.abs(m).max(axis=1, keepdims=True)
    m /= np.linalg.norm(m, axis=1)[:, None]
    near = m @ m.T >= cosine
    np.fill_diagonal(near, False)
    low = ids.copy()
    for _ in ids:
        low = np.minimum(low, np.where(near, low, 2**62).min(axis=1))
    out = {i: (0, i, True) for i, _ in rows}
    return out | {int(i): (int(n), int(k), bool(i == k)) for i, n, k in zip(ids, near.sum(axis=1), low)}


@pytest.mark.parametrize("blocks", [(8192, 16384, 16), (30, 40, 1)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, blocks):
    # The second case has more cells than vectors in a block, so all of them are split.
    for name, value in zip(("OWN_BLOCK", "VISITOR_BLOCK", "PIVOT_SPACING"), blocks):
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    crowd = centres[rng.integers(0, 12, 250) // 4 * 4] + rng.normal(size=(250, 8)) * 0.2
    vectors = [*crowd.tolist(), *rng.normal(size=(100, 8)).tolist()]
    vectors += [vectors[3], [2 * x for x in vectors[3]], vectors[3], None, [], [0.0] * 8]
    vectors += [[1.0, None] * 4, [math.nan] * 8, [math.inf] + [1.0] * 7, [1e300] + [0.0] * 7, [3.0]]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, root string, links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(table).collect()}
    assert found == expected_links(rows)
    assert sum(n for n, _, _ in found.values()) > 5000  # a crowd, not only pairs


def test_vector_links_of_empty_tables(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_links(table).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vector_links(table.where("false")).count() == 0


# --- search ---


def ranked(docs, items, k=10):
    """The ranking by scoring every document for every item."""
    terms = {i: Counter(w.translate(FOLD) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for i, t in docs}
    known = sum(bool(c) for c in terms.values())
    total = sum(sum(c.values()) for c in terms.values())
    df = Counter(w for c in terms.values() for w in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= {w.translate(FOLD) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")}
    out = set()
    for item, words in wanted.items():
        scores = []
        for doc, counts in terms.items():
            m = 10 + (90 * sum(counts.values()) * known) // total
            score = sum(
                math.floor(1000 * math.log((2 * known + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                for w in words if w in counts
            )
            scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("places, queries", [(1024, 2000), (4, 3)])
def test_search_equals_scoring_everything(spark, docs, monkeypatch, places, queries):
    # Tiny sketches give loose bounds, which must not change results.
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    rng = random.Random(2)
    texts = [(100 + i, " ".join(rng.choices([f"t{j}" for j in range(40)], k=rng.randrange(1, 60)))) for i in range(300)]
    texts += [(500 + i, "t1 t2 twin") for i in range(30)]  # ties beyond the length of a list
    table = docs.select("doc_id", "text", "score", "n").union(spark.createDataFrame([(*t, "x", 1) for t in texts], "a long, b string, c string, d int"))
    items = [(1, "T1 t2, twin"), (2, "t5 t5 t6"), (3, None), (4, ""), (5, "nowhere"), (6, "one É"), (6, "W7"), (None, "t9"), (7, "t1 " * 50 + "w14")]
    found = search(table.repartition(3), spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"), places=places)
    assert {tuple(r) for r in found.collect()} == ranked([(r.doc_id, r.text) for r in table.collect()], items)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs.where("false"), items).count() == 0
    assert search(docs.where("text is null"), items).count() == 0
    assert search(docs, items.where("false")).count() == 0


# --- spelling ---


def variants(counts):
    """form, root, neighbours and form count of every word, by trying all edits."""
    letters = {c for w in counts for c in w}

    def near(w):
        edits = {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        edits |= {w[:i] + c + w[i + 1 :] for i in range(len(w)) for c in {*letters, ""}}
        return sorted((edits - {w}) & counts.keys(), key=lambda v: (-counts[v], v))

    found = {w: near(w) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in found.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(found[w]), counts.get(form[w]))
    return out


def test_variants_equal_trying_all_edits(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(800)}
    words |= {"x" * n for n in (5, 6, 7, 40, 41)} | {"y" * 900, "y" * 899, "y" * 450 + "z" + "y" * 449}
    counts = {w: rng.choice([3, 4, 7, 9, 20, 50]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(table).collect()}
    assert found == variants(counts)
    assert group_variants(table.where("false")).count() == 0


def test_words_with_slips(spark, docs):
    expected = Counter()
    for r in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = run.translate(FOLD)
            h = zlib.crc32(f"{r.doc_id}:{run}".encode())
            at = h % len(run)
            expected[run[:at] + run[at + 1 :] if h % 97 == 0 else run] += 1
    found = {r.word: r.n for r in word_counts(with_typing_slips(docs), 1, 1).collect()}
    expected.pop("", None)
    assert found == expected
