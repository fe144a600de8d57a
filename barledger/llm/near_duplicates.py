"""Near-duplicate documents by b-bit MinHash over word shingles.

Each document becomes its set of hashed five-word shingles. The smallest value
of the set under each of 128 hash functions is taken; four minima at a time form
the key of one of 32 bands, and two mixed bits of every minimum are packed into a
signature of four longs. Documents that share a band key are candidates.
Counting the bits in which two signatures differ, corrected for chance
agreement, estimates their similarity; only pairs that may reach the threshold
are confirmed on their full shingle sets.

Documents with equal sets are folded into one before any comparison. Inside a
band group, documents are first compared with the group's most shared member only;
a second pass compares members that are still in different components and share
a rare shingle. So a large group of copies costs one comparison a document, not
one a pair, and no link between components is lost. A pair at the threshold of 0.75 misses all
bands with a probability of 5 in a million, more similar ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm.graph import components
from barledger.llm.storage import StagedTables
from barledger.llm.words import SPACED, TextBlock, blocks, mix, window_hashes

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
#: Share (in percent) of common shingles from which two documents are linked.
MIN_PERCENT = 75
#: Estimates err by about 0.046 at the threshold; five times that is allowed for.
MARGIN = 0.23

_MULTIPLIERS = (
    np.random.default_rng(20240917).integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
)
_ODD_BITS = 0x5555555555555555

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words, or a null, has none.
    """
    words = TextBlock(texts, fold=True).words(SPACED)
    hashes = words.hashes()
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield window_hashes(hashes[a:b], int(b - a))
        else:
            yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        part = short[i : i + 2048, None] * _MULTIPLIERS
        np.minimum(low, part.min(axis=0), out=low)
    return low


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in blocks(batches):
        sizes, keys_a, keys_b, low = [], [], [], np.zeros((batch.num_rows, MINIMA), np.uint32)
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            sizes.append(len(shingles))
            keys_a.append(np.add.reduce(mix(shingles)))
            keys_b.append(np.bitwise_xor.reduce(shingles * np.uint64(_ODD_BITS | 2**63)))
            if len(shingles):
                low[i] = minima(shingles)
        grouped = low.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2]).copy()
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + grouped[:, :, k])
        # The low bits of a product depend on the low bits of its factors only, so they are mixed first.
        packed = ((mix(grouped) & np.uint64(3)).reshape(-1, 4, 32) << shifts).sum(axis=2, dtype=np.uint64)

        def lists(values: np.ndarray) -> pa.Array:
            ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1).view(np.int64)))

        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(keys_a, np.uint64).view(np.int64)),
                pa.array(np.array(keys_b, np.uint64).view(np.int64)),
                lists(bands),
                lists(packed),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
        )


def _estimate(a: str, b: str):
    """Similarity estimated from two signatures, corrected for chance agreement."""
    differing = None
    for k in range(4):
        bits = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_ODD_BITS))
        differing = F.bit_count(bits) if differing is None else differing + F.bit_count(bits)
    return 1 - (differing / MINIMA) / 0.75


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(blocks(batches, "text_a"), "text_b"):
        keep = []
        for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that reach the threshold on their full shingle sets."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(x) for x in sets])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)),
                pa.array(np.repeat(batch.column("root").to_numpy(), sizes)),
                pa.array(np.repeat(sizes, sizes)),
                pa.array(np.concatenate(sets).view(np.int64)),
            ],
            ["doc_id", "root", "size", "shingle"],
        )


def _rare_shingle_pairs(apart: DataFrame, texts: DataFrame, tables: StagedTables) -> DataFrame:
    """Pairs from different components that can still be similar enough.

    Two sets that reach the threshold share one of the rarest quarter of either
    set's shingles. Copies with many changes of their own have only unique
    shingles there, so even thousands of them give few pairs.
    """
    rows = tables.keep(
        apart.join(texts, "doc_id").mapInArrow(_shingle_rows, "doc_id long, root long, size long, shingle long")
    )
    counts = tables.keep(rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"))
    found = rows.join(counts, "shingle")
    # ``common`` shingles also occur elsewhere; the unique ones rank before them.
    rare = tables.keep(
        found.withColumn("common", F.count("*").over(Window.partitionBy("doc_id")))
        .withColumn("rank", F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle")))
        .where(F.expr(f"rank - common <= 1 - ceil(size * {MIN_PERCENT} / 100)"))
        # Against a set of its own size or more, a set needs an even rarer one.
        .withColumn("early", F.expr(f"rank - common <= 1 - ceil(2 * size * {MIN_PERCENT} / {100 + MIN_PERCENT})"))
        .select("shingle", F.struct("doc_id", "root", "size", "common", "early").alias("x"))
    )
    reachable = F.expr(
        f"100 * least(x.common, y.common) >= {MIN_PERCENT} * (x.size + y.size - least(x.common, y.common))"
    )
    return (
        rare.join(rare.withColumnRenamed("x", "y"), "shingle")
        .where("x.doc_id < y.doc_id and x.root <> y.root")
        .where("(x.early or x.size > y.size) and (y.early or y.size > x.size)")
        .where(reachable)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by near-identical wording.

    ``docs`` needs ``doc_id`` (unique integers; rows with a null id are left out)
    and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (true for that document). Documents without words, null
    texts included, are linked with nothing. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tables = StagedTables(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = tables.keep(texts.mapInArrow(_sketches, _SKETCH))

    sets = ["n_shingles", "set_a", "set_b"]
    folded = tables.keep(
        sketches.where("n_shingles > 0")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("a"))
        .select("a", *sets)
    )
    one_each = sketches.join(folded.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    banded = tables.keep(one_each.select("doc_id", F.explode("bands").alias("band")))
    shared = tables.keep(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = tables.keep(banded.join(shared, "band"))
    # The member that meets most others, over all bands, is the likeliest original.
    met = tables.keep(members.groupBy("doc_id").agg(F.sum("n").alias("met")))
    heads = tables.keep(
        members.join(met, "doc_id").groupBy("band").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("negated"))).alias("top"))
    )
    members = tables.keep(members.join(heads, "band").select("band", "doc_id", (-F.col("top.negated")).alias("head")))
    signatures = one_each.select("doc_id", "signature")

    def likely(pairs: DataFrame) -> DataFrame:
        side = lambda name: signatures.select(F.col("doc_id").alias(name), F.col("signature").alias(f"sig_{name}"))
        return (
            pairs.join(side("a"), "a")
            .join(side("b"), "b")
            .where(_estimate("sig_a", "sig_b") >= MIN_PERCENT / 100 - MARGIN)
            .select("a", "b")
        )

    with_head = members.where("doc_id <> head").select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b"))
    links = tables.keep(_confirm(tables.keep(likely(with_head.distinct())), texts))
    roots = components(links, tables)

    # Members of one band group that are still apart may be linked with each other.
    grouped = tables.keep(
        members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "band", "head", "doc_id", F.coalesce("root", "doc_id").alias("root")
        )
    )
    mixed = tables.keep(
        grouped.where("doc_id <> head")
        .groupBy("band")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low < high")
        .select("band")
    )
    apart = tables.keep(grouped.where("doc_id <> head").join(mixed, "band", "left_semi").select("doc_id", "root").distinct())
    pairs = _rare_shingle_pairs(apart, texts, tables)
    more = tables.keep(_confirm(tables.keep(likely(pairs)), texts))
    if not more.isEmpty():
        roots = components(links.union(more), tables)

    of_set = tables.keep(
        folded.join(roots.withColumnRenamed("node", "a"), "a", "left").select(*sets, F.coalesce("root", "a").alias("root"))
    )
    return (
        sketches.select("doc_id", *sets)
        .join(of_set, sets, "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows with a null ``doc_id`` stay: they cannot be told apart from others.
    """
    dropped = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("__copy"))
    return docs.join(dropped, docs["doc_id"] == dropped["__copy"], "left_anti")
