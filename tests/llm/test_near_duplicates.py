"""Near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from touchline.llm import simhash
from touchline.llm.components import component_labels


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_groups_equal_all_pairs(documents):
    rand = random.Random(3)
    words = ["Alpha", "beta", "gamma", "ünder", "delta", "x"]
    texts = [" ".join(rand.choices(words, k=rand.randint(1, 4))) for _ in range(150)]
    texts += ["", None, " \t\n", "one two", texts[0], texts[0].upper().replace("Ü", "ü"), "long " * 70_000]
    got = simhash.near_duplicates(documents(*texts)).collect()
    prints = {i: _fingerprint(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == _groups(prints, pairs)


def test_links_join_all_fingerprints_within_the_radius(spark):
    """Random fingerprints with near ones planted around them, over several tiles."""
    rand = np.random.default_rng(1)
    centres = rand.integers(-(2**62), 2**62, 60)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rand.integers(0, 62, (6, 2))]
    values = sorted({int(c) for c in centres} | set(near))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.linked_fingerprints(table, 2).collect()]
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert _groups(values, links) == _groups(values, pairs)


def test_spanning_links_keep_groups():
    nodes = np.arange(40)
    pairs = np.array([(a, b) for a in nodes for b in nodes if a != b and a % 4 == b % 4])
    kept = simhash._spanning(pairs)
    assert len(kept) <= len(nodes)
    assert _groups(nodes.tolist(), kept.tolist()) == {i: i % 4 for i in nodes.tolist()}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 50)] + [(1003, 1000)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (-5, -9)], "a long, b long")
    roots = {}
    for row in component_labels(links).collect():
        roots.setdefault(row.root, set()).add(row.node)
    assert sorted(map(len, roots.values())) == [2, 50, 61]
    assert component_labels(links.where(F.lit(False))).count() == 0


def test_empty_table_and_extra_columns(documents):
    docs = documents("a b c").withColumn("fingerprint", F.lit("other")).withColumn("root", F.lit(1))
    assert simhash.near_duplicates(docs).count() == 1
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0
