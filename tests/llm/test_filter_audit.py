"""Filter orders against applying the filters one after the other. All texts are made up for the test."""

from __future__ import annotations

import random
from itertools import permutations

from touchline.llm import filter_audit
from touchline.llm.tries import Document, TextTrie

SEPARATORS = [" ", "\n", "\t ", "\x0b"]


def random_rows(count: int) -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", "é" * 40, "A" * 9, "same start " * 30 + "x", "same start " * 30 + "y", "\xa0 \x1c|"]
    for _ in range(25):
        words = [rng.choice(["the", "The", "a" * rng.randint(1, 9), "#", str(rng.random())]) for _ in range(rng.choice([5, 199, 200, 260]))]
        texts.append("".join(word + rng.choice(SEPARATORS) for word in words))
    return [(i, rng.choice(texts), rng.choice([None, "", "en", "de"]), i % 3) for i in rng.sample(range(count * 3), count)]


def plain_faults(doc_id: int, text: str, rows: list[tuple]) -> str:
    words = [w for w in text.translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
    found = "A" * (len(words) < 200)
    found += "B" * (100 * len(set(words)) < 50 * len(words))
    found += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text))
    found += "D" * any(c in text for c in "#$%&*|")
    return found + "E" * any(other < doc_id and (t or "") == text for other, t, *_ in rows)


def test_every_order_equals_running_the_filters_in_turn(spark, scratch):
    rows = random_rows(150)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, fails int").repartition(4)
    marks = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i, *_ in rows[::2]]
    labels = spark.createDataFrame([*marks, *marks[:3], (None, 1, 1)], "doc_id long, quality int, toxic int")
    masks = filter_audit.failure_masks(docs, "lang", f"{scratch}/seen")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_orders(masks, labels).collect()}

    label = {i: marks for i, *marks in marks}
    expected = {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        own = [(i, plain_faults(i, text or "", rows)) for i, text, lang, _ in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i, f in left if letter in f]
                failing = sum(letter in f for _, f in own)
                left = [(i, f) for i, f in left if letter not in f]
                expected[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    failing - len(removed),
                    sum(f == letter for _, f in own),
                    sum(label.get(i, (0, 0))[0] for i in removed),
                    sum(label.get(i, (0, 0))[1] for i in removed),
                ]
        for letter in "ABCDE":
            keys = [k for k in expected if k[0] == part and k[1][k[2] - 1] == letter]
            total = sum(expected[k][1] for k in keys)
            for k in keys:
                expected[k].append(total)
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_rows_without_an_id_or_sharing_one(spark, scratch):
    rows = [(None, "t"), (None, "t"), (4, "t"), (4, "t"), (9, "t"), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "'x' AS lang")
    masks = filter_audit.failure_masks(docs, "lang", f"{scratch}/seen")
    repeats = sorted((r.doc_id or 0, r.fails >> 4) for r in masks.collect())
    assert repeats == [(0, 0), (0, 0), (0, 0), (4, 0), (4, 0), (9, 0), (9, 1)]


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = filter_audit.failure_masks(docs, "lang", f"{scratch}/seen")
    assert filter_audit.filter_orders(masks, labels).count() == 0


def test_trie_gives_texts_back():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b\x00", b"b"]
    trie = TextTrie()
    for i, text in enumerate(texts * 2):
        assert len(trie.insert(text, Document(i, "", 0))) == (i >= len(texts))
    assert {text: found[0].doc_id for text, found in trie.texts()} == {text: i for i, text in enumerate(texts)}
    assert trie.insert(b"ab", Document(-1, "", 0))[0].doc_id == 2
