"""Token files: exact ids back from disk, one by one and as a whole. All texts are made up for the test."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import token_files

TEXTS = [
    "It's 9 o'clock.\n\n  Tea\t\tis \x1c ready\xa0\n\n!  ",
    None,
    "",
    "<|endoftext|> is text here",
    "né 東京 🙂 " * 300,
    "same",
    "same",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in TEXTS]


def test_documents_come_back_in_order_with_their_ids(spark, documents, scratch, tokenizer_file, expected):
    docs = documents(*TEXTS).withColumn("part", F.lit("clash")).repartition(3)
    token_files.write_token_files(docs, tokenizer_file, f"{scratch}/files", end_id=2, tokens_per_file=100)
    read = token_files.read_token_files(spark, f"{scratch}/files")
    placed = token_files.with_starts(read.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
    rows = placed.orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(TEXTS))]

    # Any token can be read alone.
    for path in glob.glob(f"{scratch}/files/part-*"):
        with open(path, "rb") as file:
            found = token_files.TokenFile(file.read())
        own = [i for doc_id in found.doc_ids for i in expected[doc_id]]
        assert [found.token(place) for place in range(found.n_tokens)] == own


def test_wide_ids_take_more_levels():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 400, "<u4")
    found = token_files.TokenFile(token_files.file_bytes(0, 0, [7], [len(ids)], ids))
    assert found.tokens(0, len(ids)).tolist() == ids.tolist()
    assert found.tokens(511, 1027).tolist() == ids[511:1027].tolist()
    assert [found.token(i) for i in range(len(ids))] == ids.tolist()
    with pytest.raises(IndexError):
        found.token(len(ids))


def test_rows_without_an_id_or_sharing_one_are_all_kept(spark, scratch, tokenizer_file):
    rows = [(None, "a"), (None, None), (3, "b"), (3, "b"), (3, "c"), (-1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file, f"{scratch}/files", end_id=2)
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("part", "place").collect()
    assert [r.doc_id for r in found] == [None, None, -1, 3, 3, 3]


def test_empty_table(spark, documents, scratch, tokenizer_file):
    token_files.write_token_files(documents().limit(0), tokenizer_file, f"{scratch}/files", end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/files").count() == 0
