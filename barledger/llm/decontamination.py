"""Removal of benchmark passages from training documents, in Spark SQL functions only.

Benchmark texts are lower-cased (A-Z), cut into words and turned into windows of
ten words; a shorter text is one window. Their hashes, a small table whose size
is checked, are broadcast. Every document's windows are hashed and looked up,
and hits are confirmed word by word. All words inside a confirmed window are hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm.storage import StagedTables

WINDOW_WORDS = 10
#: Hashes take 8 bytes each, so the broadcast table stays below some 100 MB. More
#: windows than this are joined by a shuffle of places and hashes instead.
BROADCAST_WINDOWS = 4_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters; an empty array for a null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS)
    # Separators at either end leave an empty part there.
    begin = F.when(parts[0] == "", 2).otherwise(1)
    size = F.size(parts) - F.when(parts[0] == "", 1).otherwise(0)
    size = size - F.when((size > 0) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.slice(parts, begin, F.greatest(size, F.lit(0)))


def _starts(words: str, length: int) -> Column:
    """Hash of the ``length`` words from every position on."""
    last = F.size(words) - length
    return F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.slice(words, i + 1, length))),
    ).otherwise(F.array().cast("array<bigint>"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Where benchmark windows occur: one row per document that has any.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``n_hit`` (words inside windows), ``items``
    (sorted distinct item ids as strings) and ``spans`` (runs of hit words as
    ``first`` and ``last`` word, counted from 0, in order). Texts without words
    match nothing. Other columns are ignored.
    """
    tables = StagedTables(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("w")).where("size(w) > 0")
    items = items.withColumn("length", F.least(F.size("w"), F.lit(WINDOW_WORDS)))
    windows = tables.keep(
        items.select(
            "item_id",
            "length",
            F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1), lambda i: F.slice("w", i, F.col("length")))).alias("window"),
        )
        .withColumn("hash", F.xxhash64("window"))
        .groupBy("hash", "length", "window")
        .agg(F.collect_set("item_id").alias("items"))
    )
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # at most ten values
    known = windows.select("hash").distinct()
    small = known.count() <= broadcast_windows

    worded = docs.select("doc_id", _words(F.col("text")).alias("w"))
    found = None
    for length in lengths:
        if small:
            part = worded.select("doc_id", "w", F.posexplode(_starts("w", length)).alias("at", "hash")).join(F.broadcast(known), "hash")
        else:
            # Words stay out of the large join; those of documents with hits are fetched once.
            places = worded.select("doc_id", F.posexplode(_starts("w", length)).alias("at", "hash")).join(known, "hash")
            places = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "hash")).alias("places"))
            part = worded.join(places, "doc_id").select("doc_id", "w", F.inline("places"))
        part = part.select("doc_id", "at", "hash", F.slice("w", F.col("at") + 1, length).alias("window"), F.lit(length).alias("length"))
        found = part if found is None else found.union(part)
    if found is None:
        found = worded.where("false").selectExpr("doc_id", "0 at", "0L hash", "w window", "0 length")
    hits = tables.keep(tables.keep(found).join(windows, ["hash", "length", "window"]).select("doc_id", "at", "length", "items"))

    reach = F.col("at") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(reach).over(before), F.lit(0))
    fresh = hits.withColumn("covered", covered).withColumn("reach", reach)
    runs = fresh.withColumn("new", F.when((F.col("at") > F.col("covered")) | ((F.col("at") == 0) & (F.col("covered") == 0)), 1).otherwise(0))
    runs = runs.withColumn("run", F.sum("new").over(Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, 0)))
    spans = (
        runs.groupBy("doc_id", "run")
        .agg(F.min("at").alias("first"), (F.max("reach") - 1).alias("last"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("last") - F.col("first") + 1).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
        )
    )
    return tables.keep(spans)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its number of words and what it shares with the benchmark.

    Without documents there are no rows; without benchmark items no document is contaminated.
    """
    hits = contaminated_words(docs, benchmark).withColumnRenamed("doc_id", "hit_id")
    counted = docs.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, all columns kept."""
    hits = contaminated_words(docs, benchmark).select(F.col("doc_id").alias("__hit"))
    return docs.join(hits, docs["doc_id"] == hits["__hit"], "left_anti")


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; other documents stay as they are.

    A cut document keeps its remaining words, each with the separator after it.
    """
    hits = contaminated_words(docs, benchmark).select(F.col("doc_id").alias("__hit"), F.col("spans").alias("__spans"))
    word, gap = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all("text", F.lit(f"({word}{gap})"), 1)
    kept = F.filter(pieces, lambda x, i: ~F.exists("__spans", lambda s: i.between(s["first"], s["last"])))
    lead = F.regexp_extract("text", f"^({gap})", 1)
    cut = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    joined = docs.join(hits, docs["doc_id"] == hits["__hit"], "left")
    return joined.select(*[cut.alias(c) if c == "text" else docs[c] for c in docs.columns])
