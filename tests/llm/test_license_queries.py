"""Licence mentions of a table against a plain search for the phrases. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from touchline.llm import queries

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _mentions(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    places = [at for at, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(places, default=None), max(places, default=None), labels


def test_phrases_equal_a_plain_search(spark, documents, tmp_path):
    rng = random.Random(8)
    words = "GNU general public license apache License cc by MIT mit É 4 _".split()
    texts = ["".join(w + rng.choice([" ", "-", "\n", ", "]) for w in rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "mitlicense", "MIT License", "the gnu general public license " * 500]
    documents(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.license_mentions(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _mentions(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
