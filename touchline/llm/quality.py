"""Document quality by a factorisation machine.

A text becomes a sparse vector of hashed words, structure statistics and the
order of magnitude of its length. The machine scores it as

    bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

and takes the pairwise sum in linear time as half the difference between the
square of the sum and the sum of the squares, per factor.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SLOTS = 1 << 16
FACTORS = 8
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_LENGTH_STEPS = 32
STATISTICS = 8
_SIZE = WORD_SLOTS + STATISTICS + _LENGTH_STEPS


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a UTF-8 text's non-zero features."""
    size = max(1, len(text))
    words = text.split()
    total = max(1, len(words))
    counts = Counter(words)
    share = [(size - len(text.translate(None, kind))) / size for kind in (_LETTERS, _UPPER, _DIGITS, _SPACE)]
    statistics = [
        *share,
        1 - share[0] - share[2] - share[3],
        len(counts) / total,
        max(counts.values(), default=0) / total,
        min(1.0, size / total / 20),
    ]
    index = np.empty(len(counts) + STATISTICS + 1, dtype=np.int64)
    value = np.empty(len(index))
    index[: len(counts)] = [crc32(w) % WORD_SLOTS for w in counts]
    value[: len(counts)] = np.fromiter(counts.values(), float, len(counts))
    value[: len(counts)] /= max(1.0, np.linalg.norm(value[: len(counts)]))
    index[len(counts) :] = np.arange(WORD_SLOTS, WORD_SLOTS + STATISTICS + 1)
    index[-1] += len(text).bit_length() % _LENGTH_STEPS
    value[len(counts) :] = [*statistics, 1.0]
    return index, value


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
        """The log-odds of label 1, and the factor sums that training reuses."""
        scaled = self.factors[index] * value[:, None]
        sums = scaled.sum(axis=0)
        pairs = (sums @ sums - np.vdot(scaled, scaled)) / 2
        return self.bias + self.weights[index] @ value + pairs, sums

    def score(self, text: bytes) -> float:
        return _probability(self.margin(*text_features(text))[0])


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    passes: int = 6,
    rate: float = 0.1,
    decay: float = 1e-5,
    seed: int = 7,
) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size per parameter.

    Without examples every score is one half.
    """
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(_SIZE), random.normal(0, 0.02, (_SIZE, FACTORS)))
    if not examples:
        model.factors[:] = 0
        return model
    seen_w, seen_v, seen_b = np.full(_SIZE, 1e-6), np.full((_SIZE, FACTORS), 1e-6), 1e-6
    for _ in range(passes):
        for i in random.permutation(len(examples)):
            index, value, label = examples[i]
            margin, sums = model.margin(index, value)
            error = _probability(margin) - label
            own = model.factors[index]
            step_w = error * value + decay * model.weights[index]
            step_v = error * value[:, None] * (sums - own * value[:, None]) + decay * own
            seen_w[index] += step_w**2
            seen_v[index] += step_v**2
            seen_b += error**2
            model.weights[index] -= rate * step_w / np.sqrt(seen_w[index])
            model.factors[index] -= rate * step_v / np.sqrt(seen_v[index])
            model.bias -= rate * error / np.sqrt(seen_b)
    return model


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> FactorisationMachine:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1 and NULL ids are left out; of several labels of one
    id the largest counts. Only features of the sampled documents reach the driver.
    """
    picked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("picked_id"))
        .agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("picked_id"), "picked_id")
        .limit(sample_rows)
    )

    @F.arrow_udf("index array<int>, value array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        kinds = {"index": pa.list_(pa.int32()), "value": pa.list_(pa.float32())}
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds)
        )

    rows = (
        docs.select(F.col(id_col).alias("picked_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(picked), "picked_id")
        .select("picked_id", "label", features("text").alias("x"))
        .select("picked_id", "label", "x.index", "x.value")
        .toArrow()
        .sort_by("picked_id")
    )
    table = zip(rows["index"], rows["value"], rows["label"].to_pylist())
    return train([(np.asarray(i.values, np.int64), np.asarray(v.values, float), y) for i, v, y in table])


def quality_score(docs: DataFrame, model: FactorisationMachine, text: Column) -> Column:
    """The probability, 0 to 1, that a text has label 1; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        machine = shared.value
        return pa.array([machine.score(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return score.asNondeterministic()(text)
