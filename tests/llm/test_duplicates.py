import hashlib
import os
import random
import re

from barledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from barledger.llm.repeated_text import drop_repeated_text, remove_repeated_text, repeated_spans
from barledger.llm.storage import StagedTables
from barledger.llm.suffix_grouping import suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(16))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def left_over(texts):
    """What is left of each text when every repeated 100-byte string is removed."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        out.append(bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_repeated_text_equals_brute_force(docs):
    rows = sorted(remove_repeated_text(docs).collect(), key=lambda r: r.doc_id)
    expected = left_over([r.text for r in docs.orderBy("doc_id").collect()])
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(e).hexdigest() for e in expected]
    assert [r.n_bytes - r.n_removed for r in rows] == [len(e) for e in expected]


def test_drop_repeated_text_keeps_columns_and_short_texts(docs):
    out = drop_repeated_text(docs)
    assert out.columns == docs.columns
    ids = {r.doc_id for r in out.collect()}
    assert 1 not in ids and {0, 3, 4, 5, 6, 7} <= ids


def test_text_without_repeats_takes_little_storage(spark):
    rng = random.Random(2)
    # Made-up words that do not repeat.
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(5000)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tables = StagedTables(spark, "test")
    assert repeated_spans(docs, tables).count() == 0
    root = tables.root.removeprefix("file:")
    written = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)
    assert 0 < written < sum(map(len, texts)) / 4


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {i for i in root if root[i] == i}


def test_short_near_duplicates_are_linked(spark):
    # Made-up texts of eight words, each followed by its first seven: they share 3 of 4 shingles.
    texts = []
    for i in range(10000):
        words = [f"{i}{c}" for c in "abcdefgh"]
        texts += [" ".join(words), " ".join(words[:7])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicate_groups(docs).where("component_id <> doc_id - doc_id % 2").count() == 0


def test_empty_tables(docs):
    none = docs.where("false")
    assert remove_repeated_text(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
