"""Column expressions for strings and arrays. All of them run in the JVM."""

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    inline,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    split,
    transform,
    translate,
    when,
)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{base_name}_{n}") not in existing_names
    )


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str, pattern: str = r"\s+") -> Column:
    """Split text on a regex and drop empty tokens. In Java, ``\\s`` matches ASCII whitespace."""
    return array_remove(split(or_empty(text), pattern), "")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds; null or empty text yields one empty line."""
    return split(or_empty(text), "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def size_or_zero(array: Column | str) -> Column:
    """Return an array's length as a bigint, or 0 if it is null."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark otherwise recomputes it per use in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if ``end <= start``."""
    return when(start < end, sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def stretch(array: Column, start: Column, end: Column) -> Column:
    """Return ``array[start:end]``, avoiding the full copy that an interpreted ``slice`` makes."""
    return transform(index_range(start, end), lambda index: array[index])


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns so that downstream filters don't recompute its fields."""
    return inline(F.array(struct))
