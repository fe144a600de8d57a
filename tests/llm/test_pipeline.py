"""The chain of corpus operators on small, odd and empty tables."""

import os

import pytest

import corpus_pipeline
from barledger.tables import load


def stages(spark, folder, documents):
    """The documents before every stage, and the result of the last."""
    tables = corpus_pipeline.StagedTables(spark, "pipeline-test")
    out = [documents]
    for _, stage in corpus_pipeline.STAGES:
        out.append(tables.keep(stage(spark, out[-1], folder)))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    *before, packed = stages(spark, folder, load(spark, folder, "documents"))
    counts = [d.count() for d in before]
    assert all(d.columns == before[0].columns for d in before)
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    ids = {r.doc_id for r in before[-1].select("doc_id").collect()}
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_empty_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert [d.count() for d in stages(spark, folder, load(spark, folder, "documents").where("false"))] == [0] * 6
