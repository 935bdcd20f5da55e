"""Column expressions for parsing and formatting tab-separated lines and numeric fields."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    replace,
    rtrim,
    split,
    substring_index,
    trim,
    when,
)

TAB = "\t"
NULL_FIELD = r"\N"

# Regexes for numeric literals. Spark's cast accepts more (hexadecimal, "1d", control characters), so fields are
# validated first. FINITE_NUMBER is ASCII decimal or scientific; STRICT_NUMBER adds case-sensitive NaN and Infinity;
# LENIENT_NUMBER adds case-insensitive inf and infinity. All allow a sign and surrounding spaces.
# Each is an atomic group, so a long malformed field cannot cause backtracking.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
FINITE_NUMBER = rf"(?> *[+-]?{_DECIMAL} *)"
STRICT_NUMBER = rf"(?> *[+-]?(?:{_DECIMAL}|NaN|Infinity) *)"
LENIENT_NUMBER = rf"(?> *[+-]?(?:{_DECIMAL}|(?i:infinity|inf)) *)"


def split_fields(line: Column | str) -> Column:
    """Split a line on tabs, dropping trailing empty fields."""
    return split(rtrim(line, lit(TAB)), TAB)


def number_or_nan(field: Column) -> Column:
    """Parse a field as a double, returning NaN if it is not a valid number."""
    return when(field.rlike(rf"\A{LENIENT_NUMBER}\z"), field.cast("double")).otherwise(
        math.nan
    )


def strip_comment(line: Column | str, trim_chars: str = " ") -> Column:
    """Remove everything from the first ``#`` onward, then trim ``trim_chars`` from both ends."""
    return trim(
        substring_index(line, "#", 1), None if trim_chars == " " else lit(trim_chars)
    )


def format_numbers(vec_col: str) -> Column:
    """Format an array of doubles as tab-separated text that round-trips without loss of precision."""
    return array_join(col(vec_col).cast("array<string>"), TAB, "NaN")


def escape_field(text_col: str) -> Column:
    """Escape backslashes, tabs and line endings so that text fits in one field. Null becomes ``\\N``."""
    field = col(text_col)
    for raw, escaped in (("\\", r"\\"), (TAB, r"\t"), ("\n", r"\n"), ("\r", r"\r")):
        field = replace(field, lit(raw), lit(escaped))
    return coalesce(field, lit(NULL_FIELD))
