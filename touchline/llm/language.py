"""Language identification by cross-parsing against labelled text.

Each language has a suffix automaton of some of its labelled text, which
recognises every string that occurs in it. A document is cut greedily into the
longest phrases that a language's text contains. In its own language a document
needs few long phrases, in another many short ones; counts are normalised by
the length of the language's text, and the smallest wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds on the labelled text that is learnt: documents per language, characters of each.
SAMPLE_DOCUMENTS = 60
PASSAGE_CHARS = 500
UNDETERMINED = "und"
# Long texts are parsed in pieces of this many characters side by side. Results do not depend on it.
_SEGMENT = 128
_SPACE, _UNKNOWN = 0, 1
# Places tried for a state's transitions before they get new room.
_TRIES = 50


@dataclass(frozen=True)
class LabelledText:
    """Per language a text to parse against, languages in order."""

    texts: tuple[tuple[str, str], ...]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class Transitions:
    """The transitions of an automaton, with all states' rows laid into one another.

    The transition of a state by a code stands at the state's ``offset`` plus the code, where
    ``owner`` names the state. So memory grows with the transitions, not with the alphabet.
    From the start, a code that the automaton lacks leads to a state of its own that nothing follows,
    as such a letter is a phrase by itself.
    """

    def __init__(self, states: list[dict[int, int]], width: int) -> None:
        states = [dict.fromkeys(range(width), len(states)) | states[0], *states[1:], {}]
        taken = bytearray(width)
        offsets = [0] * len(states)
        # Where to look next for room, by the number of a row's transitions.
        begin: dict[int, int] = {}
        for state in sorted(range(len(states)), key=lambda s: -len(states[s])):
            codes = sorted(states[state])
            if not codes:
                continue
            lowest = codes[0]
            at = taken.find(0, begin.get(len(codes), 0))
            tries = _TRIES
            while at >= 0 and any(taken[at - lowest + code] for code in codes if at - lowest + code < len(taken)):
                tries -= 1
                at = taken.find(0, at + 1) if tries else -1
            at = len(taken) if at < 0 else at
            begin[len(codes)] = at
            offsets[state] = at - lowest
            taken.extend(bytes(max(at - lowest + codes[-1] + 1 - len(taken), 0)))
            for code in codes:
                taken[at - lowest + code] = 1
        # Room on both sides, so that every state may be asked for every code.
        self.offset = np.array(offsets, np.int64) + width
        self.owner = np.full(len(taken) + 2 * width, -1, np.int64)
        self.target = np.zeros(len(self.owner), np.int64)
        sizes = [len(following) for following in states]
        codes = np.fromiter((code for following in states for code in following), np.int64, sum(sizes))
        places = np.repeat(self.offset, sizes) + codes
        self.owner[places] = np.repeat(np.arange(len(states)), sizes)
        self.target[places] = np.fromiter((to for following in states for to in following.values()), np.int64, len(codes))
        self.first = self.target[self.offset[0] + np.arange(width)]


class Parser:
    """Counts phrases of many documents at once, one character of each at a time."""

    def __init__(self, labelled: LabelledText) -> None:
        self.languages = [lang for lang, _ in labelled.texts]
        alphabet = sorted({c for _, text in labelled.texts for c in text.lower() if c.isalpha()})
        self._codes = np.where(_letters(), _UNKNOWN, _SPACE).astype(np.uint16)
        for code, char in enumerate(alphabet, _UNKNOWN + 1):
            for same in {char, char.upper()}:
                if len(same) == 1:
                    self._codes[ord(same)] = code
        # The last code pads segments.
        self._pad = len(alphabet) + _UNKNOWN + 1
        coded = [self._coded(text) for _, text in labelled.texts]
        self._tables = [Transitions(_automaton(text.tolist()), self._pad + 1) for text in coded]
        self._bits = np.array([np.log2(len(text) + 2) for text in coded])

    def _coded(self, text: str) -> np.ndarray:
        """Letters as codes, any run of other characters as one space."""
        codes = self._codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        return codes[np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)][: len(codes)]]

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text by each language; rows of NaN have no letter."""
        coded = [self._coded(text) for text in texts]
        lengths = np.array([len(c) for c in coded], np.int64)
        segments = -(-lengths // _SEGMENT)
        grid = np.full(int(segments.sum()) * _SEGMENT, self._pad, np.uint16)
        ends = segments.cumsum() * _SEGMENT
        for codes, end, count in zip(coded, ends, segments):
            grid[end - count * _SEGMENT :][: len(codes)] = codes
        steps = np.ascontiguousarray(grid.reshape(-1, _SEGMENT).T)
        owner = np.repeat(np.arange(len(texts)), segments)
        bits = np.empty((len(texts), len(self.languages)))
        first = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
        for i, table in enumerate(self._tables):
            phrases = (lengths > 0) + np.bincount(owner, self._ended(table, steps, first), len(texts))
            bits[:, i] = phrases * self._bits[i] / np.maximum(lengths, 1)
        bits[[not (codes != _SPACE).any() for codes in coded]] = np.nan
        return bits

    def _ended(self, table: Transitions, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Phrases that end within each segment, a column of ``steps``, if texts are parsed as a whole.

        ``first`` marks the segments that begin a text. The others are parsed from where their
        predecessor ends if it is parsed alone. That is nearly always the right state, as parses of
        one text soon meet; the few other segments are parsed again, in order.
        """
        begun = np.zeros(len(first), np.int64)
        ended, state = self._parsed(table, steps, begun)
        later = np.flatnonzero(~first)
        begun[later] = state[later - 1]
        again = later[begun[later] != 0]
        ended[again], state[again] = self._parsed(table, steps[:, again], begun[again])
        for at in later[begun[later] != state[later - 1]].tolist():
            while at < len(first) and not first[at] and begun[at] != state[at - 1]:
                begun[at] = state[at - 1]
                ended[at], state[at] = self._parsed_alone(table, steps[:, at].tolist(), int(begun[at]))
                at += 1
        return ended

    def _parsed(self, table: Transitions, steps: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases ended and the last state of each column, parsed from a state each."""
        # Padding ends a phrase at each step, as no text has it. Nothing follows it, so the state may go.
        phrases = -np.count_nonzero(steps == self._pad, axis=0)
        for codes in steps:
            places = table.offset[state] + codes
            known = table.owner[places] == state
            phrases += ~known
            state = np.where(known, table.target[places], table.first[codes])
        return phrases, state

    def _parsed_alone(self, table: Transitions, codes: list[int], state: int) -> tuple[int, int]:
        phrases = 0
        for code in codes:
            if code == self._pad:
                break
            place = table.offset.item(state) + code
            if table.owner.item(place) == state:
                state = table.target.item(place)
            else:
                phrases += 1
                state = table.first.item(code)
        return phrases, state


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is its start."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    end = 0
    for code in codes:
        new = len(following)
        following.append({})
        length.append(length[end] + 1)
        link.append(0)
        state, end = end, new
        while state >= 0 and code not in following[state]:
            following[state][code] = new
            state = link[state]
        if state < 0:
            continue
        target = following[state][code]
        if length[target] != length[state] + 1:
            copy = len(following)
            following.append(dict(following[target]))
            length.append(length[state] + 1)
            link.append(link[target])
            link[target] = copy
            while state >= 0 and following[state].get(code) == target:
                following[state][code] = copy
                state = link[state]
            target = copy
        link[new] = target
    return following


def fit(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    passage_chars: int = PASSAGE_CHARS,
) -> LabelledText:
    """Collect labelled text: a passage from each of a few documents per language.

    At most ``sample_documents`` per language, picked by a hash of their id, give up
    to ``passage_chars`` characters each, from anywhere in the text. Documents without text, language or id are left out.
    """
    usable = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    picked = usable.select("id", "lang", order.alias("n")).where(F.col("n") <= sample_documents)
    spare = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("id"), spare) + 1).cast("int")
    # The sample has a fixed number of ids per language.
    rows = (
        usable.join(F.broadcast(picked.select("id").distinct()), "id", "left_semi")
        .select("lang", "id", F.substr("text", start, F.lit(passage_chars)).alias("text"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("id", "ascending")])
    )
    texts: dict[str, list[str]] = {}
    for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    return LabelledText(tuple((lang, "\n".join(found)) for lang, found in texts.items()))


@lru_cache(maxsize=1)
def _parser(labelled: LabelledText) -> Parser:
    """One parser per worker process."""
    return Parser(labelled)


def language(docs: DataFrame, labelled: LabelledText, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    ``score``, 0 to 1, is the winner's probability if each language is as likely as
    its code for the text is short. NULL texts and texts without a letter are
    ``und`` with score 0, and so is every text if no language was learnt. Ties go
    to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labelled)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if shared.value.texts:
            parser = _parser(shared.value)
            for start in range(0, len(texts), 1000):
                bits = parser.cross_entropies([t or "" for t in texts[start : start + 1000].to_pylist()])
                likely = np.exp2(-4 * (bits - bits.min(axis=1, keepdims=True)))
                for i in np.flatnonzero(~np.isnan(bits[:, 0])):
                    best = bits[i].argmin()
                    langs[start + i], scores[start + i] = parser.languages[best], likely[i, best] / likely[i].sum()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify.asNondeterministic()(text)
