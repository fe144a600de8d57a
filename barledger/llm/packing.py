"""Packing of tokenised documents into few training sequences of fixed length.

Documents are tokenised once; longer ones are cut. Only the number of pieces of
each length, at most ``capacity`` counts, goes to the driver, which plans all
sequences from it by a linear grouping scheme:

1. Large lengths are sorted, split into groups of equal cardinality and rounded
   up to the largest length of their group, which leaves few sizes.
2. Over these sizes, configurations are chosen one after another: each takes the
   largest size left and the set of others that fills the sequence best, and is
   repeated as long as its sizes last.
3. Actual lengths take the places of rounded ones, which frees room.
4. Small lengths, largest first, go where they leave the least room.

The plan lists runs of equal sequences, so it grows with the number of distinct
lengths, not of documents. Spark numbers the pieces of each length and looks up
their places in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm.storage import StagedTables
from barledger.llm.words import blocks

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Lengths above this share of a sequence are large.
LARGE_SHARE = 1 / 8
GROUPS = 250
#: Words whose tokens a Python worker remembers: up to twice this number.
REMEMBERED_WORDS = 300_000
#: Bytes of text whose words are looked up together; a word counts once in each such block.
LOOKUP_BYTES = 4 << 20

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BELL = "\x07"


class _WordTokens:
    """Token ids of texts, from a memory of the ids of their words.

    The tokenizer ignores white space, so a text's ids are those of its words in
    order. Words new to the memory are tokenised together, set apart by a
    character with an id of its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        (self.bell,) = self.tokenizer.encode(_BELL, add_special_tokens=False).ids
        self.recent: dict[str, np.ndarray] = {}
        self.older: dict[str, np.ndarray] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _BELL not in w and "<|" not in w]
        for i in range(0, len(plain), 500):
            part = plain[i : i + 500]
            ids = np.array(self.tokenizer.encode_batch_fast([f" {_BELL} ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            at = np.concatenate([[-1], np.flatnonzero(ids == self.bell), [len(ids)]]).tolist()
            raw = ids.tobytes()
            for k, word in enumerate(part):
                self.recent[word] = raw[4 * at[k] + 4 : 4 * at[k + 1]]
        for word in set(words) - set(plain):
            self.recent[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text."""
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        missing = []
        for word in words:
            if word not in recent:
                if word in older:
                    recent[word] = older[word]
                else:
                    missing.append(word)
        self._learn(missing)
        ids = [recent[word] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ids = np.frombuffer(b"".join(ids), np.uint32)
        begins = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy(zero_copy_only=False)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = at[a:b]
            n = sizes[own]
            if not len(n):
                yield np.zeros(0, np.uint32)
                continue
            ends = np.cumsum(n)
            yield ids[np.arange(ends[-1]) + np.repeat(begins[own] - ends + n, n)]


_tokens: dict[str, _WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``text`` and cut it: one row per piece of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file that ignores white space, at
    the same place on every worker. Each document ends with id 1, so a null or
    empty text is one piece of length 1. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokens:
            _tokens[tokenizer] = _WordTokens(tokenizer)
        for batch in blocks(batches, limit=LOOKUP_BYTES):
            rows = []
            texts = batch.column("text").cast(pa.string()).fill_null("")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _tokens[tokenizer].encode(texts)):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def _fill(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size to take so that their sum comes closest to ``room``."""
    came_by = np.full(room + 1, -1)
    came_by[0] = len(sizes)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count, room // size)):
            new = np.flatnonzero((came_by[:-size] >= 0) & (came_by[size:] < 0))
            if not len(new):
                break
            came_by[new + size] = i
    taken = [0] * len(sizes)
    left = int(np.flatnonzero(came_by >= 0)[-1])
    while left:
        taken[came_by[left]] += 1
        left -= sizes[came_by[left]]
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Runs of equal sequences: (how many, the lengths of the pieces in each)."""
    large = sorted((n for n in counts if n > capacity * LARGE_SHARE), reverse=True)
    total = sum(counts[n] for n in large)
    groups: list[list[list[int]]] = []  # of [length, count], largest first
    share = max(1, -(-total // GROUPS))
    room = 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = share
            take = min(left, room)
            groups[-1].append([length, take])
            left, room = left - take, room - take

    open_runs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by room left

    def put(n: int, lengths: list[int]) -> None:
        open_runs[capacity - sum(lengths)].append((n, lengths))

    while groups := [g for g in groups if g]:
        sizes = [g[0][0] for g in groups]
        left = [sum(n for _, n in g) for g in groups]
        taken = _fill(sizes, [left[0] - 1, *left[1:]], capacity - sizes[0])
        taken[0] += 1
        times = min(n // k for n, k in zip(left, taken) if k)
        slots = [i for i, k in enumerate(taken) for _ in range(k)]
        while times:
            # The actual lengths at the head of each group, for as long as they last.
            heads, uses = [], defaultdict(int)
            for i in slots:
                at = 0
                while uses[i, at] >= groups[i][at][1]:
                    at += 1
                uses[i, at] += 1
                heads.append(groups[i][at][0])
            n = min(times, *(groups[i][at][1] // k for (i, at), k in uses.items()))
            for (i, at), k in uses.items():
                groups[i][at][1] -= n * k
            for i in set(slots):
                groups[i] = [x for x in groups[i] if x[1]]
            put(n, heads)
            times -= n

    for length in sorted((n for n in counts if n <= capacity * LARGE_SHARE), reverse=True):
        left = counts[length]
        while left:
            best = min((r for r, runs in open_runs.items() if runs and r >= length), default=None)
            if best is None:
                put(-(-left // (capacity // length)), [])
                continue
            n, lengths = open_runs[best].pop()
            if n > left:
                open_runs[best].append((n - left, lengths))
                n = left
            put(n, [*lengths, length])
            left -= n
    return [run for runs in open_runs.values() for run in runs]


def _places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For the pieces of each length, in number order: their sequences and offsets."""
    numbered: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length << 40 | numbered[length], first, offset))
            numbered[length] += n
            offset += length
        first += n
    key, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": sequence, "offset": offset}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` ids.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``; sequences are filled without gaps from offset 0. Null and empty
    texts are pieces of length 1. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tables = StagedTables(spark, "packing")
    pieces = tables.keep(token_pieces(docs, tokenizer, capacity))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    # Pieces of one length are numbered in shares, so a frequent length is no single group.
    shares = max(64, sum(counts.values()) // 100_000)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tables.keep(sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(own) - 1).join(sizes, ["length", "share"])
    numbered = numbered.select(*pieces.columns, (F.col("number") + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = places.value
        for batch in batches:
            key = batch.column("length").to_numpy() << 40 | batch.column("number").to_numpy()
            at = np.searchsorted(plan["key"], key, side="right") - 1
            sequence = plan["sequence"][at] + key - plan["key"][at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(plan["offset"][at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")
