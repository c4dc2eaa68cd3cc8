"""Column expressions for amounts, totals and labels."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    translate,
    trim,
    when,
)

# An optional minus sign, up to 16 digits and up to two decimal places after a point or comma.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}([.,][0-9]{1,2})?\z"


def parse_amount(text: Column | str) -> Column:
    """Parse a manually entered amount such as ``' 12,50'`` as a decimal; null if malformed."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_AMOUNT_PATTERN),
        translate(trimmed, ",", ".").try_cast("decimal(18,2)"),
    )


def total(col_names: Iterable[str]) -> Column:
    """Return the row-wise sum of count columns as a bigint; null if any of them is null."""
    return expr(" + ".join(["0L", *col_names]))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def choose_by_key(
    key_col: Column | str, choices: Mapping[str, Column | str | int]
) -> Column:
    """Map ``key_col`` to its value in ``choices``, or to null if no key matches."""
    key_col = col(key_col) if isinstance(key_col, str) else key_col
    return coalesce(*(when(key_col == key, value) for key, value in choices.items()))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
