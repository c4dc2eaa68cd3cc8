"""Column expressions for normalizing, comparing, quoting and editing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    lit,
    overlay,
    replace,
    rtrim,
    upper,
    when,
)

# Maximum length of a column name in a SQL report.
MAX_NAME_LENGTH = 128


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison by uppercasing it and trimming trailing spaces.

    Accents, leading spaces and nulls are preserved. The result is a plain string, so it
    is safe as a join, pivot or hash key.
    """
    return upper(rtrim(text))


def normalize_columns(*col_names: str) -> list[Column]:
    """Normalize the given string columns, keeping their names."""
    return [normalize_text(name).alias(name) for name in col_names]


def equals_normalized(left: Column, right: Column) -> Column:
    """Compare normalized strings; null if either is null. Exact matches skip normalization."""
    return (left == right) | (normalize_text(left) == normalize_text(right))


def matches_label(col_name: str, label: str) -> Column:
    """Check whether a column equals ``label`` after normalization."""
    return equals_normalized(col(col_name), lit(label))


def collate_case_insensitive(text: Column | str, locale: str = "pl") -> Column:
    """Apply a locale collation that ignores case and trailing spaces, leaving values unchanged."""
    return collate(text, f"{locale}_CI_RTRIM")


def is_valid_column_name(name: Column | str) -> Column:
    """Check whether a value is a valid report column name: 1 to 128 characters."""
    return F.length(name).between(1, MAX_NAME_LENGTH)


def quote_name(name: Column | str) -> Column:
    """Quote an identifier in square brackets, escaping ``]`` as ``]]``; null if it is too long."""
    escaped = replace(name, lit("]"), lit("]]"))
    return when(F.length(name) <= MAX_NAME_LENGTH, concat(lit("["), escaped, lit("]")))


def splice(text: Column | str, start: int, length: int, replacement: str) -> Column:
    """Replace ``length`` characters at the 1-based position ``start``; null if out of range."""
    if start < 1 or length < 0:
        return lit(None).cast("string")
    return when(F.length(text) >= start, overlay(text, lit(replacement), start, length))
