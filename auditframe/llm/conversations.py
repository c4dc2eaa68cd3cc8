"""Conversation turn ordering and rolling prefix hashes.

A prefix hash is the XOR of the hashes of its turns, each hashed together with its position. It is
updated once per turn, and partial hashes of a long conversation can be combined across tasks. Two
independent 64-bit halves form the 128-bit hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    octet_length,
    unhex,
    xxhash64,
)

from auditframe.operators.scan import (
    running_count,
    running_sum,
    running_xor,
    with_running_aggregates,
)

HASH_HALVES = ("high", "low")


def turn_digest(role: Column, text: Column) -> Column:
    """Return a 16-byte MD5 digest of ``role`` and ``text``. Both must be non-null."""
    return unhex(md5(concat_ws(" ", octet_length(role), role, text)))


def turn_hash_term(half: str) -> Column:
    """Hash a turn's ``position`` and ``digest`` into its XOR term for one half of the hash."""
    return xxhash64(lit(half), "position", "digest")


def pack_hash_halves(get_half: Callable[[str], Column]) -> Column:
    """Concatenate the two hash halves into a 16-byte value."""
    return unhex(
        concat(*(lpad(F.hex(get_half(half)), 16, "0") for half in HASH_HALVES))
    )


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Order the turns of each ``conv_id`` by ``turn``, ``role`` and ``digest``, nulls first.

    Adds each turn's zero-based ``position`` and aggregates over the preceding turns: their hash
    (the :data:`HASH_HALVES` columns) and the sum of their ``size`` (``start``).
    """
    return with_running_aggregates(
        turns,
        ["conv_id"],
        ["turn", "role", "digest"],
        {"position": running_count(), "start": running_sum("size")},
        {half: running_xor(turn_hash_term(half)) for half in HASH_HALVES},
    )
