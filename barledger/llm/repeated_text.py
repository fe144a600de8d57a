"""Removal of text that repeats earlier text of the corpus, byte by byte.

A byte is removed if it lies in a string of 100 bytes that also starts earlier:
in a document with a smaller id, or further to the front of the same document.

Suffixes are only sorted where text can repeat. The smallest hash among the
32-byte strings of a 100-byte window is its anchor; equal windows have equal
anchors, wherever they stand. So every text is cut into stretches of windows with
one anchor, and only anchors that occur in several different stretches matter:

1. Spark groups the stretches by anchor. Of equal stretches, all but the earliest
   are removed at once; stretches whose anchor occurs nowhere else are done.
2. The different stretches of an anchor meet in one task. It sorts their suffixes
   (see ``suffix_grouping``), one for each word, and reads repeated windows from
   neighbouring suffixes that agree for the length of a window.
3. The removed stretches of each document are joined to its text and merged.

Whole copies of a document are recognised by their hash before all this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm.storage import StagedTables
from barledger.llm.suffix_grouping import suffix_array
from barledger.llm.text_statistics import repeated
from barledger.llm.words import BLOCK_BYTES, SPACED, TextBlock, blocks, hash_spans, mix

WINDOW = 100
ANCHOR = 32
#: Words that suffixes are sorted for at once, unless one anchor has more.
SORTED_WORDS = 2500
#: Bytes of text after which repeated windows are read off.
READ_BYTES = 1 << 18
#: Stretches with a longer gap between word starts are sorted byte by byte.
LONGEST_GAP = 32

#: Bytes of one text whose windows are looked at together.
LONGEST_PART = 4 << 20

_STRETCHES = "anchor long, stretch long, doc_id long, start long, length int"
_SPANS = "doc_id long, start long, end long"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor: hashes of anchor and text, place and length.

    Windows of very long texts are looked at in parts, where a run may end early.
    """
    low_bits = np.uint64((1 << 31) - 1)
    for batch in blocks(batches, limit=BLOCK_BYTES // 2):
        block = TextBlock(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for begin in range(0, len(block.data) - WINDOW + 1, LONGEST_PART):
            data = block.data[begin : begin + LONGEST_PART + WINDOW - 1]
            bounds = block.bounds - begin
            starts = np.arange(len(data) - ANCHOR + 1)
            hashes = hash_spans(data, starts, starts + ANCHOR)
            # The leftmost smallest hash of every window, by doubling the reach.
            least = hashes & ~low_bits | starts.astype(np.uint64)
            reach, wanted = 1, WINDOW - ANCHOR + 1
            while reach < wanted:
                step = min(reach, wanted - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            at = (least & low_bits).astype(np.int64)
            row = np.searchsorted(bounds, np.arange(len(at)), side="right") - 1
            whole = np.flatnonzero(np.arange(len(at)) + WINDOW <= bounds[row + 1])
            at = at[whole]
            new = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.zeros(0, np.int64)
            start = whole[new]
            end = whole[np.append(new[1:], len(at)) - 1] + WINDOW if len(at) else start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[at[new]].view(np.int64)),
                    pa.array(hash_spans(data, start, end).view(np.int64)),
                    pa.array(ids[row[start]]),
                    pa.array(start - bounds[row[start]]),
                    pa.array((end - start).astype(np.int32)),
                ],
                ["anchor", "stretch", "doc_id", "start", "length"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every listed stretch of a document."""
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        places = batch.column("places")
        sizes = np.diff(places.offsets.to_numpy())
        flat = places.flatten()
        start = flat.field("start").to_numpy()
        length = flat.field("length").to_numpy().astype(np.int64)
        begin = start + np.repeat(block.bounds[:-1], sizes)
        ends = np.cumsum(length)
        chosen = block.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)]
        text = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(chosen)])
        yield pa.RecordBatch.from_arrays(
            [flat.field("anchor"), pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)), pa.array(start), text.cast(pa.binary())],
            ["anchor", "doc_id", "start", "stretch"],
        )


class _Stretches:
    """Stretches of whole anchor groups, their texts one after another."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        texts = pa.chunked_array(rows.column("stretch")).combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.doc, self.start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        anchor = rows.column("anchor").to_numpy()
        self.group = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))  # first stretch of each

    def repeated_windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(stretch, offset in it) of windows that also start earlier."""
        spaced = SPACED[self.data]
        begins = np.zeros(len(self.data) + 1, bool)
        begins[1:-1] = spaced[1:] & ~spaced[:-1]
        begins[self.bounds] = False
        # The distance from one word start, or the edge of a stretch, to the next.
        edges = begins.copy()
        edges[self.bounds] = True
        edges = np.flatnonzero(edges)
        gap = np.diff(edges)
        of_group = np.append(self.bounds[self.group], len(self.data))
        wide = np.maximum.reduceat(gap, np.searchsorted(edges, of_group[:-1])) > LONGEST_GAP
        by_byte = np.repeat(wide, np.diff(of_group))
        for bytewise in (False, True):
            suffixes = np.flatnonzero(by_byte if bytewise else begins[:-1] & ~by_byte)
            if len(suffixes):
                yield self._read(self._sorted(suffixes, of_group), suffixes, bytewise)

    def _sorted(self, suffixes: np.ndarray, of_group: np.ndarray) -> np.ndarray:
        """The suffixes in ascending order, for some anchor groups after others."""
        ends = np.append(suffixes[1:], len(self.data))
        ends = np.minimum(ends, self.bounds[np.searchsorted(self.bounds, suffixes, side="right")])
        raw = self.data.tobytes()
        words = [raw[a:b] for a, b in zip(suffixes.tolist(), ends.tolist())]
        cuts = np.searchsorted(suffixes, of_group)
        order, first = [], 0
        for cut in cuts[1:].tolist():
            if cut - first >= SORTED_WORDS or cut == len(suffixes):
                part = words[first:cut]
                # What follows a whole word is no white space, so it sorts above it.
                names = {w: i for i, w in enumerate(sorted(set(part), key=lambda w: w + b"\xff"))}
                if part:
                    order.append(np.array(suffix_array([names[w] for w in part]), np.int64) + first)
                first = cut
        return suffixes[np.concatenate(order)]

    def _read(self, ordered: np.ndarray, suffixes: np.ndarray, bytewise: bool) -> tuple[np.ndarray, np.ndarray]:
        """Windows are found from the first suffix inside them; ``before`` bytes precede it."""
        stretch = np.searchsorted(self.bounds, ordered, side="right") - 1
        end = self.bounds[stretch + 1]
        earlier = np.searchsorted(suffixes, ordered) - 1
        room = ordered - np.maximum(suffixes[np.maximum(earlier, 0)] * (earlier >= 0), self.bounds[stretch])
        padded = np.append(self.data, np.zeros(WINDOW, np.uint8))
        text = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[ordered]
        documents = np.unique(self.doc, return_inverse=True)[1]
        context = np.zeros(len(ordered), np.uint64)
        found = []
        for before in [0] if bytewise else range(1, int(room.max()) + 1):
            if before:
                context = mix(context + self.data[np.maximum(ordered - before, 0)] + np.uint64(1))
            fits = np.flatnonzero((room >= before) & (ordered - before + WINDOW <= end))
            if len(fits) < 2:
                continue
            own = text[fits, : WINDOW - before]
            differs = np.append(True, (own[1:] != own[:-1]).any(axis=1))
            # Neighbours that agree form one interval; windows in it differ at most in front.
            key = mix(np.cumsum(differs).astype(np.uint64) + context[fits] * np.uint64(3))
            at = stretch[fits]
            offset = ordered[fits] - before - self.bounds[at]
            by_place = np.lexsort((self.start[at] + offset, documents[at]))
            _, again = repeated(key[by_place])
            hit = by_place[again]
            found.append((at[hit], offset[hit]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the stretches of whole anchor groups; rows arrive in the order of anchors."""

    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        stretches = _Stretches(rows)
        for at, offset in stretches.repeated_windows():
            order = np.lexsort((offset, at))
            at, offset = at[order], offset[order]
            new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (offset[1:] != offset[:-1] + 1))) if len(at) else at
            last = np.append(new[1:], len(at)) - 1 if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretches.doc[at[new]]), pa.array(stretches.start[at[new]] + offset[new]), pa.array(stretches.start[at[new]] + offset[last] + WINDOW)],
                ["doc_id", "start", "end"],
            )

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= READ_BYTES:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            anchors = rows.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
            yield from spans(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
            size = sum(b.nbytes for b in waiting) if cut else 0
    if waiting:
        yield from spans(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame, tables: StagedTables) -> DataFrame:
    """Byte spans (doc_id, start, end) that repeat earlier text; they may overlap.

    Whole copies are not looked at, see :func:`whole_copies`.
    """
    # Most stretches end here, so they go straight to the shuffle and are not written as a table first.
    rows = docs.mapInArrow(_stretches, _STRETCHES)
    by_anchor = Window.partitionBy("anchor").orderBy("stretch", "doc_id", "start")
    everywhere = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = tables.keep(
        rows.withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1")
        .withColumn("several", F.first("stretch").over(everywhere) != F.last("stretch").over(everywhere))
        .withColumn("copy", F.lag("stretch").over(by_anchor).eqNullSafe(F.col("stretch")))
        .where("several or copy")
        .drop("n", "stretch")
    )
    places = (
        marked.where("not copy")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "length")).alias("places"))
    )
    texts = docs.join(places, "doc_id").select("doc_id", "text", "places")
    unlike = tables.keep(texts.mapInArrow(_cut_out, "anchor long, doc_id long, start long, stretch binary"))
    found = unlike.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_spans, _SPANS)
    copies = marked.where("copy").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    return tables.keep(found.union(copies))


def _merged(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        rows = []
        columns = (batch.column(c) for c in ("text", "copy", "starts", "ends"))
        for text, copy, starts, ends in zip(*columns):
            text = (text.as_py() or "").encode()
            gone = np.zeros(len(text) + 1, np.int32)
            if copy.as_py() and len(text) >= WINDOW:
                gone[[0, -1]] = 1, -1
            elif starts.is_valid:
                np.add.at(gone, starts.values.to_numpy(), 1)
                np.add.at(gone, ends.values.to_numpy(), -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            row = (len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest())
            rows.append((*row, kept.decode(errors="ignore")) if texts else row)
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"][: 5 if texts else 4]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]], ["doc_id", *names]
        )


def remove_repeated_text(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """What is left of every document once repeated text is removed.

    ``docs`` needs ``doc_id`` (unique integers; rows with a null id are left out)
    and ``text`` (null: empty); other columns are ignored. Returns doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 of the rest
    and, if ``with_text``, the rest as ``kept_text``, without characters of which
    only some bytes are left. An empty table gives an empty result.
    """
    tables = StagedTables(docs.sparkSession, "repeated-text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    key = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.octet_length("text").alias("size")]
    hashed = tables.keep(docs.select("doc_id", *key))
    first = tables.keep(hashed.groupBy("h1", "h2", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    copies = tables.keep(hashed.join(first, ["h1", "h2", "size"]).where("doc_id <> first").select("doc_id", F.lit(True).alias("copy")))
    spans = repeated_spans(docs.join(copies, "doc_id", "left_anti"), tables)
    spans = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    marks = tables.keep(spans.join(copies, "doc_id", "full"))
    return docs.join(marks, "doc_id", "left").mapInArrow(lambda batches: _merged(batches, with_text), columns)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated text cut out of ``text``; ``n_chars``, if present, follows.

    Documents of which nothing is left go; those that were empty before stay.
    """
    names = {"doc_id": "__id", "kept_text": "__kept", "n_removed": "__removed"}
    rest = remove_repeated_text(docs).select(*names).withColumnsRenamed(names)
    joined = docs.join(rest, docs["doc_id"] == rest["__id"], "left").where("__removed is null or __removed = 0 or __kept <> ''")
    cut = F.coalesce("__removed", F.lit(0)) > 0
    new = {"text": F.col("__kept"), "n_chars": F.length("__kept")}
    return joined.select(
        *[F.when(cut, new[c].cast(docs.schema[c].dataType)).otherwise(docs[c]).alias(c) if c in new else docs[c] for c in docs.columns]
    )
