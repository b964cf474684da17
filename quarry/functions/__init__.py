"""Column -> Column expressions built from Spark's own functions."""

from quarry.functions.expressions import (
    contains_ignore_case,
    date_from_parts,
    floor_bucket,
    is_missing,
    midnight,
    nan_to_null,
    parse_count,
    parse_plays,
    part_from_right,
    percent_ratio,
    recode_yes_no,
    scale_by_rate,
    split_first,
    strip_dash_suffix,
    strip_parenthesised,
    truncate_to_long,
)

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
