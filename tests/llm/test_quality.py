"""The factorisation machine: its linear-time sum, and accuracy on unseen rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import quality


def test_margin_equals_the_sum_over_all_pairs():
    rand = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rand.normal(size=50), rand.normal(size=(50, 4)))
    index, value = np.array([3, 7, 20, 41]), rand.normal(size=4)
    pairs = sum(
        model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i + 1, 4)
    )
    assert model.margin(index, value)[0] == pytest.approx(0.3 + model.weights[index] @ value + pairs)


def test_tells_prose_from_noise_on_unseen_documents(documents, spark):
    rand = random.Random(5)
    prose = ["the", "river", "runs", "through", "old", "towns", "and", "fields"]

    def text(good):
        words = rand.choices(prose, k=60)
        return " ".join(words) if good else " ".join(w.upper() + "$$$" for w in words)

    truth = [i % 3 > 0 for i in range(240)]
    docs = documents(*map(text, truth))
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(truth) if i < 120], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(docs, model, F.col("text")).alias("score"))
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in scored.collect() if r.doc_id >= 120]
    assert sum(right) / len(right) >= 0.95


def test_odd_rows_have_scores(documents, spark):
    docs = documents("", None, "word", "word", "w" * 300_000).withColumn("label", F.lit("x"))
    none = spark.createDataFrame([(0, None), (None, 1), (1, 7)], "doc_id long, quality int")
    model = quality.fit(docs, none)
    scores = [r.s for r in docs.select(quality.quality_score(docs, model, F.col("text")).alias("s")).collect()]
    assert scores == [0.5] * 5
