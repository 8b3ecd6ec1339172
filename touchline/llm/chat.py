"""Chat conversations as training examples, one for each assistant reply.

Every assistant turn is the target of its own example: all turns before it are
written out as context, and only the reply is trained on. Examples are formed
where a conversation's turns lie in order, and rows are passed on one by one, so
the repeated contexts are neither shuffled nor held together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gains a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation up to and with it, formatted.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, NULL first, then role and text; NULL texts and roles are empty, repeated
    rows stay. ``example`` numbers the conversation's examples from 0 and ``n_turns``
    counts the turns in ``text``; its characters from ``loss_start`` to ``loss_end`` are
    trained on. If turns follow the last reply, one more row has the whole conversation,
    with ``example`` and both bounds NULL. Line breaks and backslashes in roles are
    escaped too. Other columns are dropped.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    opening = F.concat(F.lit(START), escape(header), F.lit("\n"))
    parts = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), opening.alias("opening")).select(
        "*", F.concat("opening", escape(F.col("text")), F.lit(END + "\n")).alias("formatted")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.col("role") == ASSISTANT
    examples = parts.select(
        "conv_id",
        F.when(is_reply, F.count_if(is_reply).over(so_far) - 1).alias("example"),
        F.row_number().over(order).cast("long").alias("n_turns"),
        F.collect_list("formatted").over(so_far).alias("context"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
        (F.length("formatted") - F.length("opening")).alias("tail"),
    ).where("example IS NOT NULL OR last")
    joined = examples.withColumn("text", F.array_join("context", ""))
    trained = F.col("example").isNotNull()
    return joined.select(
        "conv_id",
        "example",
        "n_turns",
        "text",
        F.when(trained, F.length("text") - F.col("tail")).alias("loss_start"),
        F.when(trained, F.length("text") - len(END) - 1).alias("loss_end"),
    )


def example_texts(examples: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those examples whose ``conv_id`` and ``example`` are in ``chosen``."""
    keys = chosen.select("conv_id", "example").distinct()
    return examples.join(keys, ["conv_id", "example"], "left_semi").select(
        "conv_id", "example", "text", "loss_start", "loss_end"
    )


_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    for role, text in _TURN.findall(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        yield role, unescape(text)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples and digest them.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, line break, text, line break
    of each turn; ``loss_chars`` and ``loss_sha256`` of the text that is trained on, over
    all examples in order; ``formatted_chars``. The turns are those of the longest text.
    """
    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("example").isNotNull(), F.struct("example", trained.alias("reply")))))[
            "reply"
        ].alias("replies"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, replies in zip(batch["text"], batch["replies"]):
                text, loss = text.as_py(), "".join(map(unescape, replies.as_py()))
                turns = [f"{role}\n{said}\n" for role, said in read_turns(text)]
                rows.append((len(turns), _sha256("".join(turns)), len(loss), _sha256(loss), len(text)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), _DIGESTS.values())]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", *_DIGESTS])

    kind = examples.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint",
    )


_DIGESTS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
