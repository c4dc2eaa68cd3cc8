"""Deterministic pseudo-random numbers derived from a seed and a row's keys.

Unlike ``rand(seed)``, they don't change with row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    log1p,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

_MANTISSA_BITS = 53


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Return a seeded bigint hash that sorts distinct keys in pseudo-random order."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def ticket(seed: int, *keys: Column | str) -> Column:
    """Return an exponentially distributed sampling key; the lowest value is sampled first.

    The distribution gives two exact guarantees. Dividing by a weight makes a row's chance of being
    sampled next proportional to that weight (Efraimidis and Spirakis, 2006). It is also memoryless:
    subtracting the last sampled value from the remaining ones yields new, independent variates.
    """
    bits = shiftrightunsigned(random_sort_key(seed, *keys), 64 - _MANTISSA_BITS)
    return -log1p(bits * -(2.0**-_MANTISSA_BITS))


def nth_order_statistic(
    seed: int, n: Column, num_copies: Column, *keys: Column | str
) -> Column:
    """Return the ``n``-th lowest sampling key of ``num_copies`` identical rows, without an explode.

    The gap between consecutive order statistics is itself an exponential variate, divided by the
    number of remaining rows (Renyi, 1953).
    """
    return aggregate(
        sequence(lit(1), n),
        lit(0.0),
        lambda acc, rank: acc + ticket(seed, *keys, rank) / (num_copies - rank + 1),
    )
