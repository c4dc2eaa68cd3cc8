"""A Bloom filter stored as a bounded-size DataFrame, used to prefilter rows before a shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from auditframe.llm.expressions import unused_column_name

# The broadcast is at most 40 MB: 2**20 blocks, each with an id and four 64-bit lanes.
_BLOCK_BITS, _LANES = 20, 4


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``, without shuffling ``rows``.

    A key's hash selects a block and sets one bit in each of its lanes. There are no false
    negatives. The false positive rate is about 0.1% at 10 million keys and 2% at 30 million, so an
    exact join must follow. Null is treated as a regular key.
    """
    return split_by_bloom_filter(rows, keys_df, on)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see :func:`bloom_filter_rows`) and definite non-matches."""
    key_hash = xxhash64(*on)
    block_id = shiftrightunsigned(key_hash, 64 - _BLOCK_BITS)
    bit_offsets = (
        shiftright(key_hash, 6 * lane).bitwiseAND(63).cast("int")
        for lane in range(_LANES)
    )
    lane_masks = {
        unused_column_name(rows, f"lane{lane}"): call_function(
            "shiftleft", lit(1).cast("bigint"), offset
        )
        for lane, offset in enumerate(bit_offsets)
    }
    block_col = unused_column_name(rows, "block")
    blocks = keys_df.groupBy(block_id.alias(block_col)).agg(
        *(bit_or(mask).alias(lane) for lane, mask in lane_masks.items())
    )
    bit_checks = [col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items()]
    probe = partial(
        rows.join, broadcast(blocks), [block_id == col(block_col), *bit_checks]
    )
    return probe("left_semi"), probe("left_anti")
