"""Exact links between vectors of high cosine: a range join over metric cells.

Unit vectors with a cosine of at least s lie within a distance of sqrt(2 - 2s).
A few vectors serve as pivots, and every vector lives in the cell of its nearest
pivot. By the triangle inequality, a partner of a vector can only live in cells
whose border is near enough; the vector visits those, and each cell then compares
its own vectors with each other and with its visitors, independently of all other
cells. Of two cells, always the same one receives the visits, so no pair is
compared twice.

Equal vectors are folded before. Cells with many vectors or visitors are dealt to
several tasks in blocks, so that no task grows with a crowded cell. Tasks return one
row for each linked vector, never the links themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.graph import components
from barledger.llm.storage import StagedTables

#: One pivot for so many vectors, times the square root of their number.
PIVOT_SPACING = 16
#: Vectors that are looked at for each pivot that is wanted.
PIVOT_CHOICE = 8
#: Vectors that a task compares with each other: own ones of a cell, and visitors.
OWN_BLOCK, VISITOR_BLOCK = 8192, 16384
#: Room for rounding in the test for borders; it only ever adds visits.
SLACK = 1e-6

_CELLS = "id long, copies long, vector array<double>, home int, cells array<int>"
_LINKED = "id long, links long, low long"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors as rows; shorter ones are followed by zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def choose_pivots(vectors: np.ndarray, wanted: int, cosine: float) -> np.ndarray:
    """Up to ``wanted`` of the vectors, none of them linked with another."""
    chosen = np.zeros((0, vectors.shape[1]))
    for v in vectors:
        if len(chosen) == wanted:
            break
        if not len(chosen) or (chosen @ v).max() < cosine:
            chosen = np.vstack([chosen, v])
    return chosen


def cells_of(vectors: np.ndarray, pivots: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of every vector, and a table of the other cells that it visits.

    The border between two cells is a plane through the origin. A vector reaches
    over it only if its distance to the plane is at most the sine of the angle that
    ``cosine`` belongs to.
    """
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    reach = math.sqrt(1 - cosine * cosine) + SLACK
    visits = near.max(axis=1)[:, None] - near <= reach * apart[home] + SLACK
    cell = np.arange(len(pivots))
    # The lower cell receives visits if the sum of both numbers is even, else the higher one.
    receives = np.where((home[:, None] + cell) % 2 == 0, cell < home[:, None], cell > home[:, None])
    return home, visits & receives


def linked_rows(ids, copies, vectors, own, visiting, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the rows marked ``own`` with those marked ``visiting``, whose home may be the same cell.

    Returns ids, numbers of links and the smallest id of their group within these
    rows. A row that is compared as both counts the links between two own rows once
    for each end.
    """
    own_at, visit_at = np.flatnonzero(own), np.flatnonzero(visiting)
    guests = visiting > 1  # from other cells: these count links, too
    links = np.zeros(len(ids), np.int64)
    group = np.arange(len(ids))
    others = vectors[visit_at]
    step = max(1, (1 << 22) // max(1, len(visit_at)))
    for i in range(0, len(own_at), step):
        part = own_at[i : i + step]
        near = vectors[part] @ others.T >= cosine
        near &= part[:, None] != visit_at
        links[part] += near @ copies[visit_at]
        count = near.sum(axis=0)
        for j in np.flatnonzero(count * guests[visit_at]):
            links[visit_at[j]] += copies[part[near[:, j]]].sum()
        for k in np.flatnonzero(near.any(axis=1)):
            joined = np.unique(group[np.append(visit_at[near[k]], part[k])])
            if len(joined) > 1:
                group[np.isin(group, joined[1:])] = joined[0]
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, group, ids)
    out = (links > 0) | (low[group] < ids)
    return ids[out], links[out], low[group][out]


def _compare(cosine: float):
    def compare(rows: pa.Table) -> pa.Table:
        column = {c: rows.column(c).to_numpy() for c in ("id", "copies", "own", "visiting")}
        sizes = np.diff(rows.column("vector").combine_chunks().offsets.to_numpy())
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
        found = linked_rows(column["id"], column["copies"], vectors, column["own"], column["visiting"], cosine)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["id", "links", "low"])

    return compare


def _usable(vector: Column) -> Column:
    """Vectors with a direction: no null, NaN or infinite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(vectors: DataFrame, cosine: float = 0.95, column: str = "embedding") -> DataFrame:
    """The number of links of every vector, and its group.

    ``vectors`` needs ``vec_id`` (unique integers) and an array column; other columns
    are ignored. Vectors with a cosine of at least ``cosine`` are linked. Shorter
    vectors count as followed by zeros. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing. Returns vec_id, n_links,
    component_id (smallest vec_id that links lead to, its own included) and kept.
    An empty table gives an empty result.
    """
    tables = StagedTables(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    usable = rows.where(_usable(F.col("vector")))
    same = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    hashed = tables.keep(usable.select("vec_id", *same, F.size("vector").alias("width")))
    folded = tables.keep(hashed.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    n, width = folded.count(), hashed.agg(F.max("width")).first()[0]
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return plain

    single = folded.select(F.col("first").alias("vec_id"), "copies")
    distinct = usable.join(single, "vec_id").select(F.col("vec_id").alias("id"), "copies", "vector")
    wanted = math.ceil(math.sqrt(n) / PIVOT_SPACING)
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(PIVOT_CHOICE * wanted).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample.column("vector"), width), wanted, cosine)

    def place(batches):
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                unit = _matrix(part.column("vector"), width)
                home, visits = cells_of(unit, pivots, cosine)
                ends = np.append(0, np.cumsum(visits.sum(axis=1))).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(visits)[1].astype(np.int32)))
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * width), pa.array(unit.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), flat, pa.array(home.astype(np.int32)), cells],
                    ["id", "copies", "vector", "home", "cells"],
                )

    placed = tables.keep(distinct.mapInArrow(place, _CELLS))
    # One row for each cell: how many blocks its own vectors and all that are compared with them take.
    own = placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("own"))
    visits = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("visits"))
    blocks = own.join(visits, "cell", "left").select(
        "cell",
        F.ceil(F.col("own") / OWN_BLOCK).cast("int").alias("own_blocks"),
        F.ceil((F.col("own") + F.coalesce("visits", F.lit(0))) / VISITOR_BLOCK).cast("int").alias("visitor_blocks"),
    )
    blocks = F.broadcast(tables.keep(blocks))  # no more rows than pivots
    entries = placed.select("id", "copies", "vector", F.explode(F.concat(F.array("home"), "cells")).alias("cell"), "home").join(blocks, "cell")
    # Own vectors of block a meet the visitors of block b at the place (cell, a, b).
    a, b = F.pmod(F.xxhash64("id"), "own_blocks"), F.pmod(F.xxhash64(F.lit(1), "id"), "visitor_blocks")
    at_home = F.col("cell") == F.col("home")
    as_own = F.expr("transform(sequence(0, visitor_blocks - 1), b -> struct(mine as a, cast(b as long) as b))")
    as_visitor = F.expr("transform(sequence(0, own_blocks - 1), a -> struct(cast(a as long) as a, yours as b))")
    met = (
        entries.withColumns({"mine": a, "yours": b})
        .withColumn("at", F.explode(F.when(at_home, F.array_union(as_own, as_visitor)).otherwise(as_visitor)))
        .withColumn("own", (at_home & (F.col("at.a") == F.col("mine"))).cast("int"))
        .withColumn("visiting", F.when(F.col("at.b") != F.col("yours"), 0).when(at_home, 1).otherwise(2))
        .select("cell", "at.a", "at.b", "id", "copies", "vector", "own", "visiting")
    )
    linked = tables.keep(met.groupBy("cell", "a", "b").applyInArrow(_compare(cosine), _LINKED))

    groups = components(linked.select(F.col("id").alias("a"), F.col("low").alias("b")), tables)
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        folded.join(counts, F.col("first") == F.col("id"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .where("copies > 1 or links is not null")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "first").alias("root"))
    )
    found = tables.keep(hashed.join(known, ["h1", "h2"]).select(F.col("vec_id").alias("id"), "links", "root"))
    root = F.coalesce("root", "vec_id")
    return rows.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept")
    )
