"""Cross-parsing against a direct search for the longest phrases, and held-out texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm import language


def _phrases(text: str, known: str) -> int:
    count, start = 0, 0
    while start < len(text):
        size = 1
        while start + size < len(text) and text[start : start + size + 1] in known:
            size += 1
        start += size
        count += 1
    return count


def test_phrase_counts_equal_a_direct_search():
    rand = random.Random(1)
    known = "".join(rand.choices("abc ", k=300))
    parser = language.Parser(language.LabelledText((("x", known),)))
    texts = ["".join(rand.choices("abc", k=rand.randint(1, 100))) for _ in range(80)]
    known = " ".join(known.split(" ")) if "  " not in known else " ".join(x for x in known.split(" ") if x)
    bits = parser.cross_entropies(texts)[:, 0] / parser._bits[0]
    assert [round(b * len(t)) for b, t in zip(bits, texts)] == [_phrases(t, known) for t in texts]


def test_long_texts_are_parsed_as_a_whole():
    """Also texts that repeat themselves, whose parses from different places never meet."""
    rand = random.Random(4)
    known = "".join(rand.choices("abcd", k=2000)) + "aaaaa"
    parser = language.Parser(language.LabelledText((("x", known),)))
    texts = ["".join(rand.choices("abcd", k=n)) for n in (127, 128, 129, 5000)] + ["a" * 5000, "ab" * 2500, "abc" * 999, ""]
    bits = parser.cross_entropies(texts)[:-1, 0] / parser._bits[0]
    assert [round(b * len(t)) for b, t in zip(bits, texts)] == [_phrases(t, known) for t in texts[:-1]]


def test_large_alphabets_need_little_memory():
    rand = random.Random(7)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    known = "".join(rand.choices(letters, [1 / (i + 1) for i in range(3000)], k=8000))
    parser = language.Parser(language.LabelledText((("x", known),)))
    texts = [known[i : i + 40] + known[5 * i : 5 * i + 9] + "\u9fa0" + known[0] for i in range(0, 1500, 50)]
    bits = parser.cross_entropies(texts)[:, 0] / parser._bits[0]
    assert [round(b * len(t)) for b, t in zip(bits, texts)] == [_phrases(t, known) for t in texts]
    assert parser._tables[0].target.nbytes < 100 * len(known)


def test_languages_of_unseen_texts_and_odd_rows(spark):
    rand = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ö"]}

    def text(lang):
        return " ".join("".join(rand.choices(parts[lang], k=3)) for _ in range(40))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, (None, "x", "aa"), (99, None, "bb"), (98, "x", None)], "doc_id long, text string, lang string")
    labelled = language.fit(docs.where("doc_id < 40 OR doc_id > 60 OR doc_id IS NULL"))
    asked = [text("aa"), text("bb").upper(), None, "", "12 + 3 = 15", text("bb") * 500]
    new = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").withColumn("lang", F.lit(0))
    got = new.select("doc_id", language.language(new, labelled, F.col("text")).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang for r in got] == ["aa", "bb", "und", "und", "und", "bb"]
    nothing = language.fit(docs.where(F.lit(False)))
    assert new.select(language.language(new, nothing, F.col("text")).alias("l")).first().l.lang == "und"
