"""The corpus pipeline as a whole, and its stages on rows that share an id or have none. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import DOCUMENT


def test_one_row_of_each_group_stays(spark):
    copied, other, unnamed = "one text that has copies", "quite another story with its own words", "nobody gave this an id"
    rows = [(1, copied)] * 3 + [(2, copied), (2, other), (None, copied)] + [(None, unnamed)] * 3
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENT).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, unnamed), (1, copied), (2, other)]


LEAK = "how many apples does the farmer sell at the market when he keeps nine of his forty"


@pytest.fixture()
def corpus(spark, scratch):
    """Writes the tables that the stages read."""

    def write(rows: list[tuple], labels: list[tuple]) -> str:
        spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], DOCUMENT).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_leaked_rows_go_whatever_their_id(spark, corpus):
    clean = "nothing of this was ever part of any question that somebody asked"
    folder = corpus([(1, f"so {LEAK} then"), (1, clean), (None, LEAK), (None, clean), (2, None)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, clean), (1, clean), (2, "")]


def test_all_stages_together(spark, corpus):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("mar", "sol", "ten", "vil") for b in ("a", "en", "ing", "or", "us")]

    def good() -> str:
        return " ".join(rng.choice(words) for _ in range(120)).capitalize() + "."

    rows = [(i, good() if i % 2 else "BUY $$$ NOW " * 30 + str(i)) for i in range(160)]
    labels = [(i, i % 2, 0) for i in range(160)]
    copied = rows[1][1]
    rows += [(200, copied), (None, f"{good()} {LEAK} {good()}"), (201, f"{good()} Write to eve@mail.example today.")]
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus(rows, labels)).collect()}
    assert found.keys() == {i for i in range(160) if i % 2} | {201}
    assert all(r.intact and r.n_ids == len(r.ids) for r in found.values())


def test_empty_table(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0
