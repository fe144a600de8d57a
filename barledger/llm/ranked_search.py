"""Ranked lexical search: the best documents for every query, exactly.

A document's sketch is a short row of numbers. Every term adds its impact (how much
it counts for this document) to two places that its hash names, and each place keeps
the largest. The smaller of a term's two places is never below its true impact, so
one lookup for all documents and query terms at once gives upper bounds of all
scores. Documents are then scored exactly by descending bound, until no bound reaches
the score of the last one in the list.

Spark tasks do this for their own documents and return short lists, from which the
best are taken. A first pass counts documents and terms, because impacts and weights
depend on these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.llm.storage import StagedTables
from barledger.llm.words import LETTERS, TextBlock, blocks, mix

#: Places of a sketch. Longer ones give closer bounds.
PLACES = 1024
#: Queries, and bytes of their text, that one pass over the documents answers.
QUERIES, QUERY_BYTES = 2000, 8 << 20
#: Numbers that are looked up at once: documents times query terms.
LOOKUPS = 1 << 21


class Terms:
    """Distinct terms of every text of a block, ordered by text."""

    def __init__(self, texts: pa.Array):
        words = TextBlock(texts, fold=True).words(LETTERS)
        rows, hashes = words.rows(), words.hashes()
        self.count = np.diff(words.first)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))) if len(rows) else np.zeros(0, np.int64)
        self.row, self.term = rows[new], hashes[new]
        self.tf = np.diff(np.append(new, len(rows)))


def impacts(tf: np.ndarray, n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``tf`` occurrences count for in documents of ``n`` terms, in whole numbers."""
    m = 100 - 90 + (90 * n * documents) // terms
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def weights(df: np.ndarray, documents: int) -> np.ndarray:
    """What a term counts for that occurs in ``df`` of all documents."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in df], np.int64)


def _places(terms: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(terms)
    return tuple((x % np.uint64(places)).astype(np.int64) for x in (spread, spread >> np.uint64(32)))


def sketches(rows: np.ndarray, terms: np.ndarray, impact: np.ndarray, n: int, places: int) -> np.ndarray:
    """One row for each of ``n`` documents: the largest impact at every place."""
    out = np.zeros(n * places)
    for place in _places(terms, places):
        np.maximum.at(out, rows * places + place, impact)
    return out.reshape(n, places)


class Queries:
    """Distinct query terms, and which query has which."""

    def __init__(self, texts: pa.Array):
        found = Terms(texts)
        self.terms, self.of = np.unique(found.term, return_inverse=True)
        self.query = found.row
        self.n = len(texts)
        self.bounds = np.searchsorted(self.query, np.arange(self.n + 1))


def _counts(queries: Queries):
    """The documents of a task: how many have terms, all terms, and documents by query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        df = np.zeros(len(queries.terms) + 1, np.int64)
        for batch in blocks(batches):
            found = Terms(batch.column("text"))
            documents += int(np.count_nonzero(found.count))
            terms += int(found.count.sum())
            at = np.searchsorted(queries.terms, found.term)
            known = np.append(queries.terms, np.uint64(0))[at] == found.term
            df += np.bincount(at[known & (at < len(queries.terms))], minlength=len(df))
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append([-2, -1], at)), pa.array(np.append([documents, terms], df[at]))], ["term", "n"]
        )

    return count


class _Best:
    """The best documents found so far for every query."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.zeros((queries, k), np.int64)
        self.doc = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        score, doc = np.append(self.score[query], scores), np.append(self.doc[query], docs)
        best = np.lexsort((doc, -score))[: self.k]
        self.score[query], self.doc[query] = score[best], doc[best]


def _search(queries: Queries, weight: np.ndarray, documents: int, terms: int, k: int, places: int):
    """The ``k`` best documents of a task for every query, by (position of the query, doc_id, score)."""
    table = np.zeros((len(queries.terms), queries.n))
    table[queries.of, queries.query] = weight[queries.of]
    one, other = _places(queries.terms, places)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries.n, k)
        for batch in blocks(batches):
            ids = batch.column("doc_id").to_numpy()
            found = Terms(batch.column("text"))
            impact = impacts(found.tf, found.count[found.row], documents, terms)
            first = np.searchsorted(found.row, np.arange(len(ids) + 1))
            step = max(1, LOOKUPS // max(places, len(queries.terms)))
            for low in range(0, len(ids), step):
                high = min(low + step, len(ids))
                mine = slice(first[low], first[high])
                sketch = sketches(found.row[mine] - low, found.term[mine], impact[mine], high - low, places)
                # Whole numbers below 2 ** 53, so sums are exact.
                bound = np.minimum(sketch[:, one], sketch[:, other]) @ table
                rescore(best, bound, ids[low:high], found.row[mine] - low, found.term[mine], impact[mine])
        query, place = np.nonzero(best.score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best.doc[query, place]), pa.array(best.score[query, place])], ["query", "doc_id", "score"]
        )

    def rescore(best: _Best, bound: np.ndarray, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        at = np.searchsorted(queries.terms, term)
        known = at < len(queries.terms)
        known[known] = queries.terms[at[known]] == term[known]
        exact = np.zeros((len(ids), len(queries.terms)), np.int64)  # impacts of query terms
        exact[row[known], at[known]] = impact[known]
        for q in np.flatnonzero((bound >= np.maximum(best.score[:, -1], 1)).any(axis=0)):
            own = queries.of[queries.bounds[q] : queries.bounds[q + 1]]
            order = np.argsort(-bound[:, q], kind="stable")
            done, size = 0, 4 * k
            while done < len(order) and bound[order[done], q] >= max(best.score[q, -1], 1):
                some = order[done : done + size]
                best.add(q, ids[some], exact[np.ix_(some, own)] @ weight[own])
                done, size = done + size, 2 * size

    return search


def search(docs: DataFrame, items: DataFrame, k: int = 10, places: int = PLACES) -> DataFrame:
    """The ``k`` highest-scoring documents for every item: item_id, rank, doc_id, score.

    ``places`` is the length of a sketch, which changes the time taken but no result.

    ``docs`` needs ``doc_id`` (unique integers; rows with a null id are left out) and
    ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. A
    null text has no terms. Rows with the same ``item_id`` count as one item with all
    their terms. Ranks start from 1; equal scores go by ascending ``doc_id``. Items
    that share no term with any document, like empty tables, give no rows.
    """
    tables = StagedTables(docs.sparkSession, "ranked-search")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = tables.keep(
        items.groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_set("text"))).alias("text")).where("text <> ''")
    )
    n, size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    kind = items.schema["item_id"].dataType
    output = T.StructType([T.StructField("query", T.LongType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    passes = math.ceil(max(n / QUERIES, (size or 0) / QUERY_BYTES))
    found = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("item_id", kind), *output[1:]]))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        queries = Queries(part.column("text"))
        # No more rows than query terms.
        counts = dict(docs.select("text").mapInArrow(_counts(queries), "term long, n long").groupBy("term").sum("n").collect())
        documents, terms = counts.get(-2, 0), counts.get(-1, 0)
        if not terms:
            break
        weight = weights(np.array([counts.get(t, 0) for t in range(len(queries.terms))]), documents)
        lists = tables.keep(docs.mapInArrow(_search(queries, weight, documents, terms, k, places), output))
        names = docs.sparkSession.createDataFrame(
            part.select(["item_id"]).append_column("position", pa.array(np.arange(part.num_rows)))
        )
        found = found.union(lists.join(F.broadcast(names), F.col("query") == F.col("position")).select("item_id", "doc_id", "score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
