"""Near-duplicate documents by SimHash fingerprints compared in tiles.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes, so documents that share most shingles differ in few bits.
All pairs of different fingerprints within ``max_distance`` bits are found
exactly. Two fingerprints that differ in d bits also differ by at most d in
their numbers of set bits, and so do the sums over their four 16-bit quarters.
Fingerprints are therefore laid out in tiles of equal quarter counts; only
tiles whose counts differ by no more than the radius are compared, with
exclusive-or and bit counts on whole numpy arrays. Copies share a fingerprint
and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import component_labels
from touchline.session import ensure_checkpoint_dir

# Fingerprints per tile, so that comparing two tiles stays within megabytes.
TILE_ROWS = 4096
QUARTERS = 4
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 256


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    a text shorter than one shingle counts as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = (digest(join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(width))))
    votes = np.zeros(64, dtype=np.int64)
    while (some := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")).size:
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
            pa.int64(),
        )

    return of(text).alias("fingerprint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links
    of at most ``max_distance`` differing bits; a document without links is its
    own component. Empty and NULL texts share fingerprint 0. Rows with a NULL id
    keep their row and count last when a component is named. Other columns are
    ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(
        F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words)
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = component_labels(linked_fingerprints(distinct, max_distance))
    rooted = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` joining all fingerprints within ``max_distance`` bits.

    ``distinct`` has each fingerprint once. Where two tiles hold more links than
    fingerprints, a spanning set of the same groups stands for them.
    """
    tiles = _tiles(distinct)
    steps = [
        s
        for s in product(range(-max_distance, max_distance + 1), repeat=QUARTERS)
        if sum(map(abs, s)) <= max_distance and s >= (0,) * QUARTERS
    ]
    step = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps)))
    near = tiles.select(F.col("counts"), F.col("part").alias("left_part"), F.col("members").alias("left"), step.alias("step"))
    near = near.select(
        "left",
        "left_part",
        F.zip_with("counts", "step", lambda c, s: c + s).alias("counts"),
        (F.col("step") == F.array(*[F.lit(0)] * QUARTERS)).alias("same"),
    )
    pairs = near.join(tiles, "counts").where(~F.col("same") | (F.col("left_part") <= F.col("part")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _links(np.asarray(a.values), np.asarray(b.values), max_distance)
                for a, b in zip(batch.column("left"), batch.column("members"))
            ]
            ends = np.concatenate(found) if found else np.empty((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return pairs.select("left", "members").mapInArrow(compare, "a bigint, b bigint")


def _tiles(distinct: DataFrame) -> DataFrame:
    """Fingerprints packed by quarter counts, at most about TILE_ROWS to a row."""
    quarters = [
        F.bit_count(F.shiftrightunsigned("fingerprint", 64 // QUARTERS * i).bitwiseAND(0xFFFF))
        for i in range(QUARTERS)
    ]
    counted = distinct.select("fingerprint", F.array(*quarters).alias("counts"))
    # At most 17^4 combinations exist, so this side has a fixed largest size.
    parts = counted.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
    return (
        counted.join(F.broadcast(parts), "counts")
        .select("counts", part, "fingerprint")
        .groupBy("counts", "part")
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of different fingerprints within the radius, or a spanning set of them."""
    found = []
    for start in range(0, len(left), _ROWS_AT_ONCE):
        rows = left[start : start + _ROWS_AT_ONCE, None]
        x, y = np.nonzero(np.bitwise_count((rows ^ right[None, :]).view(np.uint64)) <= radius)
        pairs = np.stack([rows[x, 0], right[y]], axis=1)
        found.append(_spanning(pairs[pairs[:, 0] != pairs[:, 1]]))
    links = np.concatenate(found)
    return _spanning(links) if len(found) > 1 else links


def _spanning(pairs: np.ndarray) -> np.ndarray:
    """At most one link per node that connects the same nodes as ``pairs``."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    if len(pairs) <= len(nodes):
        return pairs
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[root[moved]]], axis=1)
