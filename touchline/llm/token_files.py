"""Token files: a corpus as token ids on disk, any of which can be read on its own.

A file holds the documents of one stretch of ids in ascending order. Its token
ids are directly addressable codes. Level 0 has the lowest byte of every token;
a bitmap beside it marks the tokens that go on, and level 1 has the next byte of
those alone, and so forth. How many tokens go on before a given one is known from
a directory of running totals, so its place on the next level needs no decoding.

Layout, little-endian: the header; per document its id (int64), whether it has one
(a byte), and its end in tokens (uint64); then per level the number of its bytes,
the bytes, the bitmap in whole blocks of 512 bits and a uint32 total per block.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC = b"tokens1\n"
# Magic, part, tokens of the part before this file, documents, tokens, levels.
_HEADER = struct.Struct("<8s5Q")
_BLOCK_BITS = 512

# A word with the white space before it. Byte-level tokenizers never let a token run
# from a word into white space, so words can be encoded one by one. The four separator
# characters are white space for Python but not for the tokenizer.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class WordEncoder(dict):
    """Encodes texts word by word with a byte-level tokenizer, remembering words met before.

    When ``most_words`` are known, they are put aside, and those met again are taken back.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # A control string inside a document is text, not a command.
        self._tokenizer.encode_special_tokens = True
        self._most_words = most_words
        self._aside: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        coded = self._aside.get(word)
        if coded is None:
            coded = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self._most_words:
            self._aside = dict(self)
            self.clear()
        self[word] = coded
        return coded

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, with the words it has already met."""
    return WordEncoder(tokenizer_json)


class TokenFile:
    """Reads one token file from a buffer, for example a memory map."""

    def __init__(self, data: bytes | memoryview) -> None:
        magic, self.part, self.before, self.n_docs, self.n_tokens, n_levels = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, _HEADER.size
        ids, known = self._take("<i8", self.n_docs), self._take("u1", self.n_docs)
        self.doc_ids = np.ma.array(ids, mask=known == 0)
        self.ends = self._take("<u8", self.n_docs)
        self._levels = []
        for _ in range(n_levels):
            size = int(self._take("<u8", 1)[0])
            blocks = -(-size // _BLOCK_BITS)
            chunks, bits = self._take("u1", size), self._take("u1", blocks * _BLOCK_BITS // 8)
            self._levels.append((chunks, bits, self._take("<u4", blocks)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes
        return found

    def _rank(self, level: int, place: int) -> int:
        """How many of the level's codes before ``place`` go on."""
        _, bits, totals = self._levels[level]
        block, rest = divmod(place, _BLOCK_BITS)
        if block == len(totals):
            block, rest = block - 1, _BLOCK_BITS
        first = block * _BLOCK_BITS // 8
        tail = np.unpackbits(bits[first : first + -(-rest // 8)], count=rest, bitorder="little")
        return int(totals[block]) + int(tail.sum())

    def token(self, place: int) -> int:
        """One token id, by its place in the file."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for level, (chunks, bits, _) in enumerate(self._levels):
            value |= int(chunks[place]) << 8 * level
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            place = self._rank(level, place)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The token ids from ``start`` to before ``end``."""
        ids = np.zeros(end - start, "<u4")
        places = slice(None)
        for level, (chunks, bits, _) in enumerate(self._levels):
            if start == end:
                break
            ids[places] |= chunks[start:end].astype("<u4") << 8 * level
            first = start >> 3
            goes_on = np.unpackbits(bits[first : -(-end // 8)], bitorder="little")[start - 8 * first :][: end - start]
            on = np.flatnonzero(goes_on)
            places = on if level == 0 else places[on]
            start = self._rank(level, start)
            end = start + len(on)
        return ids


def file_bytes(part: int, before: int, doc_ids: list[int | None], ends: list[int], ids: np.ndarray) -> bytes:
    """The content of a token file; ``ends`` are the documents' ends in ``ids``."""
    levels = []
    rest = ids
    while len(rest) or not levels:
        goes_on = rest > 255
        blocks = -(-len(rest) // _BLOCK_BITS)
        bits = np.zeros(blocks * _BLOCK_BITS // 8, "u1")
        packed = np.packbits(goes_on, bitorder="little")
        bits[: len(packed)] = packed
        in_block = np.bitwise_count(bits).reshape(blocks, -1).sum(axis=1, dtype=np.uint64)
        totals = (np.cumsum(in_block) - in_block).astype("<u4")
        levels += [struct.pack("<Q", len(rest)), rest.astype("u1").tobytes(), bits.tobytes(), totals.tobytes()]
        rest = rest[goes_on] >> 8
    header = _HEADER.pack(MAGIC, part, before, len(doc_ids), len(ids), len(levels) // 4)
    known = np.array([i is not None for i in doc_ids], "u1")
    named = np.array([i or 0 for i in doc_ids], "<i8")
    return b"".join([header, named.tobytes(), known.tobytes(), np.array(ends, "<u8").tobytes(), *levels])


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, tokens_per_file: int = 1 << 24
) -> None:
    """Encode every text and write token files to the new ``folder``, in ascending ``doc_id``.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are not read. Documents
    without an id come first, those that share one are in order of their texts' hashes, and all
    are kept. A NULL text is empty. ``end_id`` follows each document. A file ends with the
    document that fills it, so it exceeds ``tokens_per_file`` by at most one document.

    Spark's own writer commits the files, so they can go to any store that Spark reaches, and
    a task that is run again leaves no second copy. It adds a line break to each, which readers ignore.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, ends, coded = [], [], bytearray()

        def file_row() -> pa.RecordBatch:
            content = file_bytes(part, before, doc_ids, ends, np.frombuffer(bytes(coded), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                coded += encoder.encode(text.as_py() or "")
                coded += end
                doc_ids.append(doc_id.as_py())
                ends.append(len(coded) // 4)
                if ends[-1] >= tokens_per_file:
                    yield file_row()
                    before += ends[-1]
                    doc_ids, ends, coded = [], [], bytearray()
        if doc_ids:
            yield file_row()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        # Rows that share an id may be many, so their order goes on by text and by where they came from.
        .withColumns({"_hash": F.xxhash64("text"), "_from": F.spark_partition_id()})
        .repartitionByRange("doc_id", "_hash", "_from")
        .sortWithinPartitions("doc_id", "_hash")
        .select("doc_id", "text")
        .mapInArrow(pack, "content binary")
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the token files: ``doc_id``, ``part``, ``place`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers. ``place`` counts the tokens
    before the document in its part; ``with_starts`` turns it into a place in the whole corpus.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file, start = TokenFile(content.as_buffer()), 0
                # A million tokens or so at a time.
                for first, last in _stretches(file.ends, 1 << 20):
                    rows = []
                    for k in range(first, last):
                        end = int(file.ends[k])
                        rows.append((file.part, file.before + start, file.tokens(start, end).tobytes()))
                        start = end
                    parts, places, ids = zip(*rows)
                    doc_ids = pa.array(file.doc_ids[first:last].tolist(), pa.int64())
                    columns = [doc_ids, pa.array(parts), pa.array(places), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "place", "ids"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, "doc_id bigint, part bigint, place bigint, ids binary")


def _stretches(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents that hold about ``size`` tokens each."""
    first = 0
    while first < len(ends):
        begin = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + size, "right")))
        yield first, last
        first = last


def with_starts(documents: DataFrame) -> DataFrame:
    """Replace ``part`` and ``place`` by ``start``, the tokens of all documents before.

    ``documents`` also has each one's ``n_tokens`` and is read twice, so it should be a
    written table. The running total has one row per part, as many as tasks that wrote.
    """
    sizes = documents.groupBy("part").agg(F.max(F.col("place") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = documents.join(before, "part").withColumn("start", F.col("before") + F.col("place"))
    return placed.drop("part", "place", "before")
