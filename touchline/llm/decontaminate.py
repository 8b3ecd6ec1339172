"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Short test items hide in documents hundreds of times their size, where plain
MinHash sees almost no similarity. Items are therefore partitioned by their
number of shingles, and each partition has its own bound: the hashes below it are
the sketch of an item, about ``SKETCH_HASHES`` of them or all it has if they are
fewer. A document's sketch for a partition is every hash below the same bound, so
it grows with the document and never loses a short item.

A document that contains an item shares most of the item's sketch. It is then
enough to look for the sketch hashes that the fewest documents have: one of them
at least is shared. A prompt template that many items and documents have in
common so proposes no pairs. Candidates are verified by the exact share of the
item's shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Expected size of an item's sketch: this many hashes to twice as many.
SKETCH_HASHES = 64
# How far below its expected value, in standard deviations, the shared part of a
# sampled sketch may fall for the pair to be a candidate still.
DEVIATIONS = 4
# A filter of this many bits keeps shingles that no item has out of the shuffle.
# Its size is fixed, however many items there are.
FILTER_BITS = 1 << 26
_CACHED_WORDS = 300_000
_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words, computed on first use; starts afresh when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class Shingles:
    """The shingles of one text: runs of five words, or the whole of a shorter text.

    Words are lower-case; ASCII punctuation and white space separate them.
    """

    def __init__(self, text: str, hashes: _WordHashes) -> None:
        self.words = text.lower().encode().translate(_TO_SPACE).split()
        self.width = min(SHINGLE_WORDS, len(self.words))
        word = np.fromiter(map(hashes.__getitem__, self.words), np.uint64, len(self.words))
        count = len(word) - self.width + 1 if self.width else 0
        mixed = np.full(count, self.width, np.uint64)
        for i in range(self.width):
            mixed = (mixed ^ word[i : i + count]) * _MULTIPLIER
            mixed ^= mixed >> np.uint64(32)
        self.hashes = mixed

    def __getitem__(self, i: int) -> bytes:
        return b" ".join(self.words[i : i + self.width])


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id``, ``containment`` of at least ``min_containment``.

    ``items`` has ``item_id`` and ``text``. Containment is the share of the item's
    distinct shingles that occur in the document. An item of fewer than five
    words only matches a document that has just these words. NULL or wordless
    texts match nothing; rows with a NULL id are left out; rows that share an id
    count as one text. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    wanted = _item_shingles(items).checkpoint()
    bits = spark.sparkContext.broadcast(_filter_bits(wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordHashes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = Shingles(text, cache)
                maybe = np.flatnonzero(_passes(bits.value, shingles.hashes))
                if len(maybe):
                    own, first = np.unique(shingles.hashes[maybe], return_index=True)
                    found = (shingles[i] for i in maybe[first])
                    rows += zip([doc] * len(own), own.view(np.int64).tolist(), found)
            columns = list(zip(*rows)) or [[]] * 3
            kinds = (batch.schema.field(0).type, pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "hash", "shingle"])

    kind = docs.schema[id_col].dataType.simpleString()
    hits = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .where("doc_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(search, f"doc_id {kind}, hash bigint, shingle binary")
        .checkpoint()
    )
    candidates = hits.join(_probes(wanted, hits, min_containment), "hash").select("doc_id", "item_id").distinct()
    return (
        candidates.join(wanted.select("item_id", "shingle", "item_shingles"), "item_id")
        .join(hits.select("doc_id", "shingle").distinct(), ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id")
        .agg((F.count("*") / F.first("item_shingles")).alias("containment"))
        .where(F.col("containment") >= min_containment)
    )


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = contained_items(docs, items, id_col=id_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)


def _probes(wanted: DataFrame, hits: DataFrame, min_containment: float) -> DataFrame:
    """Per item the sketch hashes, ``item_id`` and ``hash``, one of which every match shares.

    Of a sketch of m hashes a match shares at least s, so it has one of any m - s + 1. Those
    are taken that the fewest documents have. For a whole item as its sketch, s is exact.
    """
    size = F.col("item_shingles")
    # Items of 2^k to 2^(k+1) - 1 shingles are one partition, with one share of all hashes.
    share = F.least(F.lit(1.0), 2 * SKETCH_HASHES / F.pow(F.lit(2.0), F.floor(F.log2(size))))
    # The upper bits of a hash decide, as the lower ones choose its place in the filter.
    place = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    sketch = (
        wanted.select("item_id", "hash", size, (share < 1).alias("sampled"))
        .where(place < share)
        .distinct()
        .join(hits.groupBy("hash").agg(F.count("*").alias("documents")), "hash", "left")
    )
    item = Window.partitionBy("item_id")
    m = F.count("*").over(item)
    spread = F.when(F.col("sampled"), DEVIATIONS * F.sqrt(m * min_containment * (1 - min_containment))).otherwise(0)
    # Rounded first: 0.8 of 35 must not become 29 for a digit far behind the point.
    shared = F.greatest(F.ceil(F.round(m * min_containment - spread, 6)), F.lit(1))
    rank = F.row_number().over(item.orderBy(F.coalesce("documents", F.lit(0)), "hash"))
    return sketch.select("item_id", "hash", rank.alias("rank"), (m - shared + 1).alias("needed")).where("rank <= needed")


def _item_shingles(items: DataFrame) -> DataFrame:
    """Distinct ``item_id``, ``hash``, ``shingle`` with the item's number of shingles."""

    @F.arrow_udf("array<struct<hash: bigint, shingle: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        cache = _WordHashes()
        cuts = (Shingles(t, cache) for t in texts.to_pylist())
        rows = [[{"hash": h, "shingle": s[i]} for i, h in enumerate(s.hashes.view(np.int64).tolist())] for s in cuts]
        return pa.array(rows, pa.list_(pa.struct({"hash": pa.int64(), "shingle": pa.binary()})))

    each = (
        items.where("item_id IS NOT NULL AND text IS NOT NULL")
        .select("item_id", F.explode(cut("text")).alias("s"))
        .select("item_id", "s.hash", "s.shingle")
        .distinct()
    )
    return each.join(each.groupBy("item_id").agg(F.count("*").alias("item_shingles")), "item_id")


def _filter_bits(wanted: DataFrame) -> np.ndarray:
    """The filter as 64-bit words with a bit set for each item shingle."""
    bit = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    one = F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")
    words = (
        wanted.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(one).alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
