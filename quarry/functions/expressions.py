"""Scalar Column expressions shared by the analyses.

All of them are compositions of built-in ``pyspark.sql.functions`` so they stay
inside whole-stage code generation; none is a Python UDF. They are written to
work with ANSI SQL mode on: anything that could raise on dirty input (casts,
divisions, date construction) uses the ``try_`` form and yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: ColumnOrName, allow_sign: bool = True) -> Column:
    """Read a count stored as text.

    After trimming spaces, an optional minus sign (when ``allow_sign``) followed by
    digits gives that integer; anything else -- ``''``, ``'12.0'``, ``'n/a'``,
    garbled text, or a value beyond 64 bits -- is NULL.
    """
    text = F.trim(_col(c))
    pattern = r"^-?[0-9]+\z" if allow_sign else r"^[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_plays(c: ColumnOrName) -> Column:
    """Play counts stored as text: trimmed digits only, else NULL."""
    return parse_count(c, allow_sign=False)


def nan_to_null(c: ColumnOrName) -> Column:
    """Treat a floating NaN as a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnOrName, floating: bool = False) -> Column:
    """NULL, or NaN for floating columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def percent_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator * 100``; NULL when either side is missing (NULL or
    NaN) or the denominator is zero, instead of an error."""
    num = nan_to_null(_col(numerator).cast("double"))
    den = nan_to_null(_col(denominator).cast("double"))
    return F.try_divide(num, den) * F.lit(100.0)


def contains_ignore_case(c: ColumnOrName, needle: str) -> Column:
    """Substring test on lower-cased text; the needle is taken literally."""
    return F.lower(_col(c)).contains(F.lower(F.lit(needle)))


def recode_yes_no(c: ColumnOrName) -> Column:
    """``'Y'`` and ``'N'`` -- compared without case and trailing spaces -- become
    ``'Yes'`` and ``'No'``; every other value, NULL included, is kept."""
    col = _col(c)
    key = F.upper(F.rtrim(col))
    return F.when(key == "Y", F.lit("Yes")).when(key == "N", F.lit("No")).otherwise(col)


def split_first(c: ColumnOrName, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before it, text after it).

    Spaces are kept. Without a separator the head is the whole text and the tail
    NULL; later separators stay in the tail.
    """
    col = _col(c)
    pos = F.instr(col, sep)
    head = F.when(pos > 0, F.substring_index(col, sep, 1)).otherwise(col)
    tail = F.when(pos > 0, F.substr(col, pos + F.lit(len(sep))))
    return head, tail


def part_from_right(c: ColumnOrName, n: int, max_parts: int = 4) -> Column:
    """Dotted-name splitting: commas become dots, the text is cut at dots and the
    ``n``-th part from the right is returned.

    More than ``max_parts`` parts, a missing part or an empty part give NULL.
    """
    parts = F.split(F.replace(_col(c), F.lit(","), F.lit(".")), r"\.", -1)
    n_parts = F.size(parts)
    part = F.when((n_parts <= max_parts) & (n_parts >= n), F.element_at(parts, -n))
    return F.when(part != "", part)


def strip_parenthesised(c: ColumnOrName) -> Column:
    """Remove every innermost ``( ... )`` group in one pass, without trimming."""
    return F.regexp_replace(_col(c), r"\([^()]*\)", "")


def strip_dash_suffix(c: ColumnOrName) -> Column:
    """Remove everything from the first space-hyphen to the end."""
    return F.regexp_replace(_col(c), r"(?s) -.*$", "")


def midnight(c: ColumnOrName) -> Column:
    """A timestamp without time zone truncated to midnight of the same day."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Midnight of (year, month, day) when that is a real calendar date, else NULL."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero)


def floor_bucket(c: ColumnOrName, width: int = 10) -> Column:
    """Lower edge of the ``width``-wide bucket holding the value (year -> decade)."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")


def scale_by_rate(c: ColumnOrName, rate: float = 0.04, per: float = 10) -> Column:
    """Earnings from plays: ``value * rate / per`` as a double."""
    return (_col(c).cast("double") * F.lit(float(rate))) / F.lit(float(per))


def truncate_to_long(c: ColumnOrName) -> Column:
    """Drop the fraction (toward zero) and return a 64-bit integer; NULL on overflow."""
    return _col(c).try_cast("bigint")


__all__ = [
    "contains_ignore_case",
    "date_from_parts",
    "floor_bucket",
    "is_missing",
    "midnight",
    "nan_to_null",
    "parse_count",
    "parse_plays",
    "part_from_right",
    "percent_ratio",
    "recode_yes_no",
    "scale_by_rate",
    "split_first",
    "strip_dash_suffix",
    "strip_parenthesised",
    "truncate_to_long",
]
