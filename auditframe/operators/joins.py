"""Join helpers for tables with skewed keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
)

from auditframe.functions.values import literal_array

# A million rows of keys and counts take a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# A bitmap of 2**18 ID buckets takes 32 KB.
_MAP_BITS = 18


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_is_key: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to a lookup ``table``.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table just aggregated by the join key doesn't, so a plain join would process
    a hot key in a single task. Null-safe equality partitions by different expressions, which
    forces a separate shuffle of the lookup table unless it is small enough for Spark to broadcast.

    Null keys match only if ``null_is_key`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    table = (table if null_is_key else table.dropna(subset=keys)).withColumnsRenamed(
        aliases
    )
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table, conditions, how).drop(*aliases.values())


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


class IdFilter:
    """An approximate scan-time filter that drops most rows whose ID is not in ``ids_df``.

    The ID range is pushed down to Parquet, and a fixed-size bitmap marks the buckets of that range
    that contain a requested ID. A subsequent join must remove the false positives. If IDs increase
    over time, filtering on one month's IDs prunes the history, however many IDs that month has.
    The range and bitmap are computed on first use and reused for every other table.
    """

    def __init__(self, ids_df: DataFrame, id_column: str):
        self._wanted, self._id = ids_df, col(id_column)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Pre-filter ``rows``, skipping tables small enough to broadcast as not worth the cost."""
        size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        if size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold():
            return rows
        return rows.filter(self._is_near)

    @cached_property
    def _is_near(self) -> Column:
        min_id, max_id = self._wanted.agg(F.min(self._id), F.max(self._id)).first()
        if min_id is None:
            return lit(False)
        shift = max((max_id - min_id).bit_length() - _MAP_BITS, 0)
        bucket = shiftright(self._id, shift).bitwiseAND(2**_MAP_BITS - 1).cast("int")
        word_index = shiftright(bucket, 6)
        bit_index = bucket % 64
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        words = dict(self._wanted.groupBy(word_index).agg(bit_or(mask)).collect())
        bitmap = literal_array(
            (words.get(i, 0) for i in range(2**_MAP_BITS // 64)), "bigint"
        )
        return self._id.between(min_id, max_id) & (
            bit_get(bitmap[word_index], bit_index) == 1
        )
