"""How the filters of a corpus interact: what each removes, in every order they could run in.

Each document gets a mask with one bit per filter that it fails. All orders follow from
the number of documents per mask. One filter drops documents whose whole text repeats that
of a document with a smaller id. It works with compressed tries: texts are dealt out by
ranges of their beginnings, so that equal texts meet in one trie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tries import Document, TextTrie

_RESULT = "doc_id bigint, part string, fails int"
# Bytes that a task's trie may take before it is emptied.
_TRIE_BYTES = 32_000_000


def text_faults(text: bytes) -> str:
    """Letters of the plain filters that a text fails.

    A: under 200 words. B: under half of the words distinct. C: over 3% capitals A to Z.
    D: holds a symbol of markup or code. Words are separated by ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    characters = len(text.translate(None, bytes(range(0x80, 0xC0))))
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 3 * characters,
        "D": len(text.translate(None, b"#$%&*|")) < len(text),
    }
    return "".join(letter for letter, fails in failed.items() if fails)


def failure_masks(
    docs: DataFrame,
    part: str,
    folder: str,
    faults: Callable[[bytes], str] = text_faults,
    letters: str = "ABCDE",
    cells: int = 2_000,
) -> DataFrame:
    """One row per document: ``doc_id``, ``part`` and ``fails``.

    Bit k of ``fails`` stands for the k-th letter. The last letter is the filter of repeated
    texts, the others are those that ``faults`` returns. ``part`` names a column; a NULL there
    or in ``text`` counts as empty. Documents without an id neither repeat nor are repeated,
    and those that share an id don't repeat each other. Intermediate rows go to ``folder``.

    Every task first drops repeats among its own rows, so a text that a third of all documents
    share is sent on once per task. Then texts are dealt out by their beginnings. A beginning is
    lengthened while the texts that share it hold more than one in ``cells`` of all bytes; what even
    then stays together is cut by a hash of the whole text.
    """
    repeated = 1 << len(letters) - 1
    bits = {letter: 1 << k for k, letter in enumerate(letters)}

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            done: list[Document] = []
            for doc_id, name, text in zip(*(column.to_pylist() for column in batch.columns)):
                document = Document(doc_id, name, sum(bits[letter] for letter in faults(text)))
                if doc_id is None:
                    done.append(document)
                else:
                    done += _repeats(trie.insert(text, document), repeated)
            yield _rows(done, [None] * len(done))
            if trie.size > _TRIE_BYTES:
                yield from _with_texts(trie)
                trie = TextTrie()
        yield from _with_texts(trie)

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, before = TextTrie(), None
        for batch in batches:
            done: list[Document] = []
            *fields, texts, hashes = (column.to_pylist() for column in batch.columns)
            for document, text, own_hash in zip(map(Document, *fields), texts, hashes):
                # Equal texts follow each other, so between others the trie can be emptied.
                if own_hash != before and trie.size > _TRIE_BYTES:
                    done += trie.firsts()
                    trie = TextTrie()
                before = own_hash
                done += _repeats(trie.insert(text, document), repeated)
            yield _rows(done)
        yield _rows(list(trie.firsts()))

    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")), text
    ).mapInArrow(within_task, f"{_RESULT}, text binary").write.parquet(folder)
    seen = spark.read.parquet(folder)
    open_rows = seen.where("text IS NOT NULL")
    beginning = _beginning(open_rows, cells)
    # A beginning can be long, so ranges are cut by its first bytes and its hash.
    order = {"head": F.substring(beginning, 1, 32), "cell": F.xxhash64(beginning), "hash": F.xxhash64("text")}
    ranged = (
        open_rows.withColumns(order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "part", "fails", "text", "hash")
    )
    settled = seen.where("text IS NULL").select("doc_id", "part", "fails")
    return settled.unionByName(ranged.mapInArrow(within_range, _RESULT))


def _beginning(rows: DataFrame, cells: int) -> Column:
    """The part of a text by which it is dealt out: 8 bytes, or 8 times as many while too many texts share it.

    Of each length at most ``cells`` beginnings are too large, so the driver gets a bounded list.
    """
    longest, total = rows.agg(F.max(F.length("text")), F.sum(F.length("text"))).first()
    lengths = [8]
    while lengths[-1] < (longest or 0):
        lengths.append(lengths[-1] * 8)

    def first(length: int) -> Column:
        return F.substring("text", 1, length)

    shared = F.array(
        *[F.when(F.length("text") > n, F.struct(F.lit(n).alias("n"), F.xxhash64(first(n)).alias("h"))) for n in lengths]
    )
    large = (
        rows.select(F.length("text").alias("size"), F.inline(F.array_compact(shared)))
        .groupBy("n", "h")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") > (total or 0) / cells)
        .collect()
    )
    beginning = F.col("text")
    for n in reversed(lengths):
        longer = F.xxhash64(first(n)).isin([row.h for row in large if row.n == n])
        beginning = F.when(longer, beginning).otherwise(first(n))
    return beginning


def _repeats(documents: list[Document], bit: int) -> list[Document]:
    return [document._replace(fails=document.fails | bit) for document in documents]


def _with_texts(trie: TextTrie) -> Iterator[pa.RecordBatch]:
    documents: list[Document] = []
    texts: list[bytes] = []
    size = 0
    for text, firsts in trie.texts():
        documents += firsts
        texts += [text] * len(firsts)
        size += len(text) * len(firsts)
        if size > 4_000_000:
            yield _rows(documents, texts)
            documents, texts, size = [], [], 0
    yield _rows(documents, texts)


def _rows(documents: list[Document], texts: list[bytes | None] | None = None) -> pa.RecordBatch:
    ids, parts, fails = zip(*documents) if documents else ([], [], [])
    columns = {"doc_id": pa.array(ids, pa.int64()), "part": pa.array(parts, pa.string()), "fails": pa.array(fails, pa.int32())}
    if texts is not None:
        columns["text"] = pa.array(texts, pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def filter_orders(masks: DataFrame, labels: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``masks`` comes from ``failure_masks``; ``labels`` has ``doc_id`` and the marks ``quality``
    and ``toxic``, where 1 counts if any row of a document says so. Documents are counted as
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but gone before),
    ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost``. ``shapley`` adds up what
    the filter removes over all orders, which is its fair share times their number.

    The number of orders is the factorial of the number of filters. A part without documents has no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    found = masks.groupBy("doc_id", "part", "fails").count().join(marks, "doc_id", "left")
    counts = found.groupBy("part", "fails").agg(
        F.sum("count").alias("all"),
        F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("count")).otherwise(0)).alias("toxic"),
    )

    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            steps.append(("".join(order), step, before, 1 << letters.index(letter)))
            before |= steps[-1][-1]
    # What a step does depends on its filter and on the set before it, not on that set's order.
    situations = F.array(
        *[F.struct(F.lit(b).alias("before"), F.lit(bit).alias("bit")) for b, bit in sorted({s[2:] for s in steps})]
    )
    fails = F.col("fails")
    failing = fails.bitwiseAND(F.col("bit")) != 0
    present = fails.bitwiseAND(F.col("before")) == 0

    def documents(kind: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(kind)).otherwise(0)).cast("long")

    effects = counts.select("*", F.inline(situations)).groupBy("part", "before", "bit").agg(
        documents("all", present & ~failing).alias("kept"),
        documents("all", present & failing).alias("removed"),
        documents("all", ~present & failing).alias("redundant"),
        documents("all", fails == F.col("bit")).alias("unique_fails"),
        documents("good", present & failing).alias("good_lost"),
        documents("toxic", present & failing).alias("toxic_lost"),
    )
    orders = masks.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    over_all = Window.partitionBy("part", "bit")
    return effects.join(F.broadcast(orders), ["before", "bit"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(over_all).alias("shapley"),
    )
