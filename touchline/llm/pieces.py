"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text's characters and keeps, for each boundary, the
last piece of the best path to it and where that piece began. Only boundaries
within the longest piece's length can start a new piece, so the search retains
just that window; whenever the paths of all boundaries in the window run back
to one common boundary, the ids before it are final and are handed on. A text
of any length is encoded in constant memory.

For a byte-pair model the best path to a boundary is the one the model's own
merge order produces: its last piece is the one that the merges would leave
apart from the piece before it. Exactly one piece meets this at each boundary,
and the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
_CACHED = 400_000
_CACHED_CHARS = 48
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_PART = f"\n| *[^ \n{_LETTERS}]*[{_LETTERS}]+| *[^ \n{_LETTERS}]+| +"


class _Remembered(dict):
    """Remembers a function's results for short keys; starts afresh when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        found = self._function(key)
        if len(key) <= _CACHED_CHARS:
            if len(self) >= _CACHED:
                self.clear()
            self[key] = found
        return found


class PieceCodec:
    """Encodes texts to piece ids and back, given a serialised byte-pair model.

    Characters without a piece become the ids of their UTF-8 bytes, so every
    text comes back exactly, the model's own space mark included.
    """

    def __init__(self, model: bytes) -> None:
        source = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._bytes = [0] * 256
        self._text: list[bytes] = []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._text.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self._text.append(b"")
            else:
                piece = piece.replace(_SPACE_MARK, " ")
                self._ids[piece] = i
                self._text.append(piece.encode())
        self._scores = {p: source.get_score(i) for p, i in self._ids.items()}
        self._longest = max(map(len, self._ids), default=1)
        # Pieces by their characters from the last to the first: each character leads
        # to the piece that begins with it, if any, and the characters before it.
        self._backwards: dict[str, list] = {}
        for piece in self._ids:
            node = [None, self._backwards]
            for char in reversed(piece):
                node = node[1].setdefault(char, [None, {}])
            node[0] = piece
        self._apart = _Remembered(lambda pair: self._stay_apart(*pair))
        self._merges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        self._known = _Remembered(self._part_ids)
        # Where no piece has a letter before another character, a space after one, or
        # a line break, all paths meet: such texts can be cut there beforehand.
        joined = re.compile(f"[{_LETTERS}][^{_LETTERS}]|[^ ] |\n")
        cut = not any(map(joined.search, self._ids))
        self._parts = re.compile(_PART if cut else "(?s:.+)")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        parts = self._parts.findall(" " + text) if text else ()
        return np.frombuffer(b"".join(map(self._known.__getitem__, parts)), np.int32)

    def _part_ids(self, part: str) -> bytes:
        return np.array([i for some in self.stream(part) for i in some], np.int32).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids that ``encode`` gave."""
        return b"".join(map(self._text.__getitem__, ids))[1:].decode()

    def stream(self, text: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a character stream, each group as soon as it is final."""
        longest, backwards, apart = self._longest, self._backwards, self._apart
        window, end = "", 0
        # Per boundary of the window: where its last piece begins, and the piece.
        begins, last = [0], [""]
        for char in text:
            window += char
            end += 1
            earlier, begin = backwards, end
            while begin and (node := earlier.get(window[begin - 1])):
                begin -= 1
                piece, earlier = node
                if piece and apart[last[begin], piece]:
                    break
            else:
                begin, piece = end - 1, ""
            begins.append(begin)
            last.append(piece)
            if end >= 4 * longest and (settled := self._common_boundary(begins)):
                yield self._path(begins, last, window, settled)
                window = window[settled:]
                begins = [max(0, b - settled) for b in begins[settled:]]
                last = last[settled:]
                end -= settled
        yield self._path(begins, last, window, end)

    def _common_boundary(self, begins: list[int]) -> int:
        """The latest boundary on the paths of all that may still start a piece."""
        live = set(range(len(begins) - self._longest, len(begins)))
        while len(live) > 1:
            newest = max(live)
            live.remove(newest)
            live.add(begins[newest])
        return live.pop()

    def _path(self, begins: list[int], last: list[str], window: str, end: int) -> list[int]:
        groups: list[list[int]] = []
        while end:
            piece = last[end]
            if piece:
                groups.append([self._ids[piece]])
            else:
                groups.append([self._bytes[b] for b in window[begins[end] : end].encode()])
            end = begins[end]
        return [i for group in reversed(groups) for i in group]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces ends in these two pieces.

        No piece on the left leaves the right one alone. Merges run from the best
        score down: a merge over the seam comes about if
        it is due while the parts on either side of the seam are both still there.
        """
        scores = self._scores
        if not left:
            return True
        for a, a_ends in self._edges(left)[1]:
            for b, b_ends in self._edges(right)[0]:
                due = scores.get(a + b)
                if due is not None and due > a_ends and due >= b_ends:
                    return False
        return True

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts that are first, and last, while a piece is merged from characters.

        Each comes with the score of the merge that ends it.
        """
        edges = self._merges.get(piece)
        if edges is None:
            firsts, lasts = [], []
            parts = list(piece)
            while len(parts) > 1:
                due = [(self._scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                score, i = max(due)
                i = -i
                if i == 0:
                    firsts.append((parts[0], score))
                if i == len(parts) - 2:
                    lasts.append((parts[-1], score))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            never = (piece, float("-inf"))
            edges = self._merges[piece] = [*firsts, never], [*lasts, never]
        return edges


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process, with the parts it has already met."""
    return PieceCodec(model)


def piece_ids(spark: SparkSession, model_file: str, text: Column) -> Column:
    """A struct of ``ids``, an array of int, and ``intact``, whether they decode to the text.

    Both are NULL for a NULL text.
    """
    model = _shared_model(spark, model_file)

    @F.arrow_udf("ids array<int>, intact boolean")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        ids, intact = [], []
        for item in texts:
            text = item.as_py() or ""
            ids.append(codec.encode(text))
            intact.append(codec.decode(ids[-1].tolist()) == text if item.is_valid else None)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
        lists = pa.ListArray.from_arrays(ends, values, mask=texts.is_null())
        return pa.StructArray.from_arrays([lists, pa.array(intact, pa.bool_())], ["ids", "intact"])

    return encode.asNondeterministic()(text)


def piece_text(spark: SparkSession, model_file: str, ids: Column) -> Column:
    """The text of a column of ids; NULL stays NULL."""
    model = _shared_model(spark, model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array([codec.decode(r.values.tolist()) if r.is_valid else None for r in rows], pa.string())

    return decode.asNondeterministic()(ids)


def _shared_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
