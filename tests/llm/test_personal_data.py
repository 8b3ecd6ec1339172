"""Personal data against plain regular expressions. All data here is made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if _valid(kind, m[0])
    ]


def test_strict_kinds_equal_the_patterns(documents):
    rand = random.Random(4)
    bits = ["a@b.co", "_x@y.org", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112"]
    bits += ["+1 (555) 010-9999", "+", "7", "é𝄞", " ", "user%x", "0005.6.7.8", "+49 30", "-", "(", "z.z@z-z.z.z"]
    texts = ["".join(rand.choices(bits, k=rand.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "1.1.1.1 " * 1000, "9" * 30_000, "a" * 200_000, "x@y.z" + ".z" * 20_000]
    rows = personal_data.find_spans(documents(*texts).withColumn("found", F.lit(0))).collect()
    for row in rows:
        got = [(s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS]
        assert got == _spans(texts[row.doc_id] or ""), texts[row.doc_id]


def test_checksums_and_context_decide_the_looser_kinds(documents):
    iban, ssn, token = "GB82 WEST 1234 5698 7654 32", "123-45-6789", "0123456789abcdef" * 2
    texts = [f"pay {iban}", f"pay {iban[:-1]}3", f"number {ssn}", f"SSN {ssn}", f"sum {token}", f'token = "{token}"']
    rows = personal_data.find_spans(documents(*texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans if s.kind not in PATTERNS] for r in rows] == [["iban"], [], [], ["ssn"], [], ["secret"]]


def test_context_counts_for_whole_lists_and_after_a_match(documents):
    numbers, keys = [f"123-45-{6000 + i}" for i in range(300)], [f"{i:064x}" for i in range(5)]
    texts = [f"SSN {', '.join(numbers)}", f"keys: {', '.join(keys)}", f"{numbers[0]} is their SSN"]
    texts += [f"SSN {numbers[0]}" + " and then a good many other words" * 3 + f" {numbers[1]}" + " or more of these words" * 3]
    rows = personal_data.find_spans(documents(*texts)).orderBy("doc_id").collect()
    assert [len([s for s in r.spans if s.kind in ("ssn", "secret")]) for r in rows] == [300, 5, 1, 1]
    redacted = personal_data.redact(documents(*texts[:2])).orderBy("doc_id").collect()
    assert [r.text for r in redacted] == ["SSN " + ", ".join(["[SSN]"] * 300), "keys: " + ", ".join(["[SECRET]"] * 5)]


def test_redaction(documents):
    texts = ["Write to a@b.co or a@c.co, now", "no data", None, "", "300.1.1.1 and 1.2.3.4"]
    rows = personal_data.redact(documents(*texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["Write to [EMAIL] or [EMAIL], now", "no data", None, "", "300.1.1.1 and [IP]"]
