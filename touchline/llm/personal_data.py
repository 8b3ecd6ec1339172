"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Everything is Spark's own string and array functions. A pattern's matches and
the gaps between them give each span's place; a validator drops matches whose
checksum, digit count or parts are impossible; a context word shortly before or
after a match, or the list that it stands in, raises its score. Matches of the strict kinds stand on their own, the
looser kinds need their context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5
_BLOCK = 128


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _ip_parts_fit(found: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return found.rlike(rf"^{part}(\.{part}){{3}}$")


def _luhn(found: Column) -> Column:
    """13 to 19 digits whose Luhn sum divides by ten."""

    def add(total: Column, digit: Column) -> Column:
        value = digit["d"].cast("int") * F.when(digit["i"] % 2 == 1, 2).otherwise(1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    digits = _digits(found)
    each = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.struct(d.alias("d"), i.alias("i")),
    )
    return F.length(digits).between(13, 19) & (F.aggregate(each, F.lit(0), add) % 10 == 0)


def _mod_97(found: Column) -> Column:
    """An account number whose rearranged digits leave the remainder 1 by 97."""
    compact = F.replace(found, F.lit(" "))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    digits = F.transform(
        F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0)), lambda c: F.conv(c, 36, 10)
    )

    def step(rest: Column, value: Column) -> Column:
        return (rest * F.when(F.length(value) == 2, 100).otherwise(10) + value.cast("int")) % 97

    return F.aggregate(digits, F.lit(0), step) == 1


def _phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _always(found: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Possessive quantifiers and look-behinds only keep long runs from being tried
# again from each character; they do not change what matches.
STRICT_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always,
        0.7,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_parts_fit,
        0.6,
        r"\bip\b|address|host|server",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, 0.6, "phone|call|tel|mobile|fax"),
)
CONTEXT_KINDS = (
    Kind(
        "iban",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
        _mod_97,
        0.7,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        _always,
        0.3,
        "ssn|social security",
    ),
    Kind(
        "secret",
        r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
        _always,
        0.3,
        "token|secret|password|key",
    ),
)
KINDS = STRICT_KINDS + CONTEXT_KINDS


def find_spans(docs: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: an array of ``kind``, ``start``, ``end``, ``score`` per document.

    Places count code points, the end is exclusive. Spans are ordered by kind, as
    listed in ``KINDS``, then by start; spans of one kind do not overlap. NULL
    texts have no spans. A column already named ``into`` is replaced.
    """
    found = docs
    names = [f"__{into}_{kind.name}" for kind in KINDS]
    for name, kind in zip(names, KINDS):
        found = found.withColumn(name, _matches(F.coalesce(text_col, F.lit("")), kind))
    located = found.withColumns({name: _located(F.col(name), kind) for name, kind in zip(names, KINDS)})
    return located.withColumn(into, F.concat(*names)).drop(*names)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span in ``text_col`` by its kind in brackets, such as ``[EMAIL]``.

    Kinds are replaced one after another, in the order of ``KINDS``. NULL texts
    stay NULL; texts without personal data stay as they are.
    """
    for kind in KINDS:
        matches = f"__redact_{kind.name}"
        label = F.lit(f"[{kind.name.upper()}]")
        parts = F.transform(
            F.col(matches),
            lambda m: F.concat(m["gap"], F.when(m["score"] >= MIN_SCORE, label).otherwise(m["found"])),
        )
        rest = F.element_at(F.split(F.col(text_col), kind.pattern, -1), -1)
        docs = (
            docs.withColumn(matches, _matches(F.col(text_col), kind))
            .withColumn(
                text_col,
                F.when(F.size(matches) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col(text_col)),
            )
            .drop(matches)
        )
    return docs


def _matches(text: Column, kind: Kind) -> Column:
    """Every match with the gap before it and its score; 0 if it is not valid."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    # Texts without a match are not split.
    return _let(found, lambda f: F.when(F.size(f) > 0, _let(gaps, lambda g: _scored(g, f, kind))))


def _scored(gaps: Column, found: Column, kind: Kind) -> Column:
    """Matches scored by the wording around them.

    The wording is the text on either side without other matches of the kind and
    without what merely separates them, so all entries of a list share its context.
    """

    def worded(gap: Column) -> Column:
        return gap.rlike(r"\p{L}") | (F.length(gap) > CONTEXT_CHARS)

    def has_context(wording: Column, passed: Column) -> Column:
        # With the space between them, this many pieces fill the context.
        most = CONTEXT_CHARS // 2
        first = F.greatest(passed - most, F.lit(0))
        before = F.array_join(F.slice(wording["last"], first + 1, passed - first), " ")
        after = F.array_join(F.slice(wording["first"], passed + 1, F.lit(most)), " ")
        return F.right(before, F.lit(CONTEXT_CHARS)).rlike(kind.context) | F.left(after, F.lit(CONTEXT_CHARS)).rlike(
            kind.context
        )

    def scored(wording: Column, passed: Column) -> Column:
        def score(match: Column, i: Column) -> Column:
            raised = F.when(has_context(wording, passed[i]), min(1.0, kind.score + CONTEXT_BONUS)).otherwise(kind.score)
            return F.struct(
                gaps[i].alias("gap"), match.alias("found"), F.when(kind.valid(match), raised).otherwise(0.0).alias("score")
            )

        return F.transform(found, score)

    pieces = F.transform(
        F.filter(gaps, worded),
        lambda g: F.struct(
            F.lower(F.left(g, F.lit(CONTEXT_CHARS))).alias("first"), F.lower(F.right(g, F.lit(CONTEXT_CHARS))).alias("last")
        ),
    )
    passed = _running_totals(F.transform(gaps, lambda g: worded(g).cast("int")))
    return _let(pieces, lambda wording: _let(passed, lambda p: scored(wording, p)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _located(matches: Column, kind: Kind) -> Column:
    """Accepted matches as spans."""
    advance = F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["found"]))
    spans = _let(
        _running_totals(advance),
        lambda ends: F.zip_with(
            matches,
            ends,
            lambda m, end: F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(m["found"])).alias("start"),
                end.alias("end"),
                m["score"].alias("score"),
            ),
        ),
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.coalesce(F.filter(spans, lambda s: s["score"] >= MIN_SCORE), empty)


def _running_totals(values: Column) -> Column:
    """Sums of an array up to each element, in blocks so that long arrays stay fast."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def block(v: Column, b: Column) -> Column:
        return F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK))

    def sums(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int"))
        return _let(
            F.transform(blocks, lambda b: total(block(v, b))),
            lambda totals: F.flatten(
                F.transform(
                    blocks,
                    lambda b: _let(
                        total(F.slice(totals, F.lit(1), b)),
                        lambda base: F.transform(
                            block(v, b), lambda _, i: base + total(F.slice(v, b * _BLOCK + 1, i + 1))
                        ),
                    ),
                )
            ),
        )

    return _let(values, sums)
