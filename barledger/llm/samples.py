"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct texts with their 0/1 labels: at most ``per_class`` ids of each.

    The ids are those with the smallest hashes among labelled ids that are not
    held out, so the choice does not depend on file order. Null labels and
    labels of documents that do not exist are passed over.
    """
    known = labels.where(~held_out()).select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("__label"))
    parts = [
        known.where(F.col("__label") == k).distinct().orderBy(F.xxhash64("__id"), "__id").limit(per_class) for k in (0, 1)
    ]
    chosen = parts[0].union(parts[1])
    rows = (
        docs.select(F.col("doc_id").alias("__doc"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))
        .select("text", "__label", "__id")
        .toArrow()
        .sort_by("__id")
    )
    seen, keep = set(), []
    for i, text in enumerate(rows.column("text").to_pylist()):
        if text not in seen:
            seen.add(text)
            keep.append(i)
    rows = rows.take(pa.array(keep, pa.int64()))
    return rows.column("text").combine_chunks(), rows.column("__label").to_numpy()
