"""Column expressions that parse the text fields of the review export and event feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review time formats accepted by the shop's export, tried per row in this order (Spark patterns).
REVIEW_TIME_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy",
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm",
]

_INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_NUM_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(c: Column | str) -> Column:
    """Trim every kind of white space (Spark's ``trim`` removes spaces only)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """Null, empty or white space only."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (trim_ws(c) == "")


def parse_id(text: Column) -> Column:
    """Integer text, or decimal text truncated toward zero; null when it does not parse."""
    return F.when(text.rlike(_INT_TEXT),
                  F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def parse_finite_double(text: Column) -> Column:
    """Decimal text as a finite double; NaN, infinities and words give null."""
    return F.when(text.rlike(_NUM_TEXT), text.try_cast("double"))


def parse_review_time(text: Column, formats: list[str] | None = None) -> Column:
    """Try each format per row; the first that parses wins (session time zone, UTC).

    The text is the variable of a lambda, so that it is computed once and not per format.
    """
    fmts = formats or REVIEW_TIME_FORMATS
    return F.transform(F.array(text), lambda t: F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in fmts]))[0]


def parse_event_time(text: Column) -> Column:
    """ISO-8601 event time with optional offset ('Z' is UTC, zone-less is UTC), to the second.

    Words such as 'yesterday' or 'now', which Spark's cast would accept, are refused.
    """
    t = trim_ws(text)
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
                  r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")
    return F.when(iso, F.date_trunc("second", t.try_cast("timestamp")))
