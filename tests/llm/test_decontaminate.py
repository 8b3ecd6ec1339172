"""Contained benchmark items against exact shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm import decontaminate


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_pairs_equal_exact_containment(documents, spark):
    rand = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rand.choices(words, k=rand.randint(12, 50))) for _ in range(30)]
    items += ["short item", "Short, item!", "", None, items[0]]
    texts = [None, "", "short item", "a short item here", "SHORT item."]
    for i in range(120):
        body = rand.choices(words, k=rand.choice([20, 300, 9000]))
        part = items[i % 30].split()
        cut = rand.randint(0, len(part) // 3)
        at = rand.randint(0, len(body))
        texts.append(" ".join(body[:at] + part[cut:] + body[at:]).title())
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(*texts).withColumn("item_id", F.lit(1)).withColumn("hash", F.lit("x"))
    got = {(r.doc_id, r.item_id): r.containment for r in decontaminate.contained_items(docs, table).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = _shingles(item or "")
            share = len(own & _shingles(text or "")) / len(own) if own else 0
            if share >= 0.8:
                want[d, i] = share
    assert got == want and len(want) > 20
    kept = decontaminate.without_items(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_items_of_one_shingle_are_found_in_every_document(documents, spark):
    rand = random.Random(5)
    bodies = [[f"w{rand.randrange(10**6)}" for _ in range(60)] for _ in range(300)]
    docs = documents(*(" ".join([*b[:30], "one two three four five", *b[30:]]) for b in bodies))
    items = spark.createDataFrame([(1, "One two three four five")], "item_id long, text string")
    assert decontaminate.contained_items(docs, items).count() == len(bodies)


def test_long_items_are_found_by_a_sample_of_their_shingles(documents, spark):
    """Items of hundreds of words, whole or with a part missing, among other text."""
    rand = random.Random(7)
    items = [[f"w{rand.randrange(10**5)}" for _ in range(rand.choice([150, 400, 1500]))] for _ in range(60)]
    texts = [" ".join(["before", *item[: len(item) * (100 - i % 15) // 100], "after"]) for i, item in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.contained_items(documents(*texts), table).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(60)]


def test_a_shared_template_proposes_no_pairs(documents, spark):
    """Items and documents all begin with one instruction; only one document has an item's own part."""
    template = "Read the question below with care and choose the one answer that fits it best of all:"
    own = [" ".join(f"q{i}x{j}" for j in range(12)) for i in range(300)]
    items = spark.createDataFrame([(i, f"{template} {x}") for i, x in enumerate(own)], "item_id long, text string")
    docs = documents(*(f"{template} {own[7] if i == 5 else f'd{i} ' * 9}" for i in range(400)))
    found = decontaminate.contained_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(5, 7, 1.0)]
    wanted = decontaminate._item_shingles(items)
    hits = docs.crossJoin(wanted.groupBy("hash").count().where("count > 1")).select("doc_id", "hash")
    assert hits.join(decontaminate._probes(wanted, hits, 0.8), "hash").count() == 0


def test_no_items_or_no_documents(documents, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contained_items(documents("a b c d e f"), items).count() == 0
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontaminate.contained_items(documents("a").where(F.lit(False)), some).count() == 0
