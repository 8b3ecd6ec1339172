"""Column expressions used by the cleaning and dimension steps.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL value when building a surrogate key, kept so
# that keys equal those already stored by existing warehouse builds.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Characters after which a new word starts for title casing: whitespace and
# ASCII punctuation.
_WORD_BREAK = r"[\s\p{Punct}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes NULL; nothing is trimmed."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def title_case(c: str | Column) -> Column:
    """Upper-case each word's first letter and lower-case the rest.

    A word starts at the beginning or after whitespace or ASCII punctuation,
    so ``guinea-bissau`` gives ``Guinea-Bissau`` and ``côte d'ivoire`` gives
    ``Côte D'Ivoire``. Spark's ``initcap`` only breaks words at spaces, so a
    space is inserted after every break character, ``initcap`` runs, and the
    inserted spaces are removed again.
    """
    c = col_of(c)
    spaced = F.regexp_replace(F.lower(c), f"({_WORD_BREAK})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"({_WORD_BREAK}) ", "$1")


def event_param(params: str | Column, key: str, slot: str) -> Column:
    """Typed value of the first entry with ``key`` in a key/value list.

    ``slot`` is ``string_value``, ``int_value`` or ``double_value``. A missing
    key, an empty or NULL list, or a value held in another slot gives NULL. A
    repeated key does not fail: the first entry counts.
    """
    params = col_of(params)
    # ``params.key`` is the array of keys (no lambda, so it stays in generated
    # code); ``array_position`` is 1-based and 0 when absent, and ``get`` gives
    # NULL for the resulting out-of-range index -1.
    position = F.array_position(params["key"], F.lit(key)).cast("int")
    return F.get(params, position - 1)["value"][slot]


def label_currency_usd(c: str | Column, label: str = "USD") -> Column:
    """Any non-NULL currency code becomes ``label``; amounts are unchanged.

    The shop reports every amount in USD, but some events carry a wrong
    currency label, so the label is overwritten rather than converted.
    """
    c = col_of(c)
    return F.when(c.isNotNull(), F.lit(label))


def parse_compact_date(c: str | Column) -> Column:
    """Parse ``YYYYMMDD`` (text or integer) to a date.

    An unparseable value fails the job, whatever the session's ANSI setting: a
    bad date must stop the build.
    """
    text = col_of(c).cast("string")
    day = F.try_to_date(text, "yyyyMMdd")
    bad = F.raise_error(F.concat(F.lit("not a YYYYMMDD date: "), text)).cast("date")
    return F.when(text.isNotNull() & day.isNull(), bad).otherwise(day)


def null_if_negative(c: str | Column) -> Column:
    """Negative amounts become NULL; zero stays zero."""
    c = col_of(c)
    return F.when(c >= 0, c)


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the columns joined by '-', NULL read as a sentinel."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def micros_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_micros(col_of(c))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated.

    Computed on microseconds, so 0.9 s to 2.1 s gives 1, not the 2 that
    counting second boundaries would give.
    """
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return (micros / F.lit(1_000_000)).cast("long")


def monday_of(d: str | Column) -> Column:
    """The Monday on or before a date (``weekday`` is 0 for Monday)."""
    d = col_of(d)
    return F.date_sub(d, F.weekday(d))


def calendar_attributes(d: str | Column) -> dict[str, Column]:
    """Calendar columns of a date, in date-dimension order."""
    d = col_of(d)
    weekday_number = (F.weekday(d) + 1).cast("long")
    return {
        "year_number": F.year(d).cast("long"),
        "month_number": F.month(d).cast("long"),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week_number": weekday_number,
        "day_of_week_name": F.date_format(d, "EEEE"),
        "week_start_date": monday_of(d),
        "is_weekend": weekday_number.isin(6, 7),
    }
