"""Rank keys with an external merge sort that stores its runs, splitters and offsets as tables.

Tasks sort their input into *runs*, stored as *blocks* of consecutive keys. Each pass merges a
bounded number of runs into one. Block boundaries (first and last keys) are used to range-partition
that merge into evenly sized *shards*, and each shard is merged in its own task with a loser tree.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, posexplode, sequence

from auditframe.llm.chunks import CHUNK_BYTES, map_chunks, map_groups
from auditframe.operators.joins import lookup
from auditframe.operators.scan import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from auditframe.sources.scratch import write_through

# Keys are distinct, so a block's first key uniquely identifies it.
_BLOCK_SCHEMA = "first string, last string, size bigint, keys array<string>"


def rank_keys(keys: DataFrame, shard_rows: int, fan_in: int) -> DataFrame:
    """Assign each ``key`` a 1-based ``rank`` in code point order. Keys must be distinct strings.

    A task merges at most ``fan_in`` runs and about ``shard_rows`` keys. Only counts are collected
    to the driver.
    """
    if shard_rows < 1 or fan_in < 2:
        raise ValueError(
            "a shard needs at least one row, and a merge at least two runs"
        )
    # A shard also reads one block per run that starts before it. Small blocks limit that overhead.
    block_rows = max(shard_rows // (4 * fan_in), 1)
    sort_chunk = partial(_build_sorted_run, block_rows)
    blocks = write_through(
        map_chunks(
            keys.select("key"),
            sort_chunk,
            f"head string, {_BLOCK_SCHEMA}",
            CHUNK_BYTES // shard_rows,
        )
    )
    run_heads = write_through(
        blocks.filter("first = head").select("head", lit(0).alias("index"))
    )
    run_ids = with_running_aggregates(
        run_heads, ["index"], ["head"], {"run": running_count()}
    )
    block_bounds = write_through(lookup(blocks.drop("keys"), run_ids, "head"))
    num_runs = run_heads.count()

    while num_runs > 1:
        shards = _assign_shards(block_bounds, fan_in, shard_rows // block_rows)
        blocks_by_shard = shards.join(blocks.select("first", "keys"), "first").groupBy(
            "run", "shard"
        )
        merge_shard = partial(_merge_shard, block_rows)
        blocks = write_through(
            map_groups(blocks_by_shard, merge_shard, f"run bigint, {_BLOCK_SCHEMA}")
        )
        block_bounds = blocks.drop("keys")
        num_runs = ceil(num_runs / fan_in)

    offsets = with_running_aggregates(
        block_bounds, ["run"], ["first"], {"before": running_sum("size")}
    )
    blocks_with_offsets = blocks.select("first", "keys").join(offsets, "first")
    return blocks_with_offsets.select(
        "before", posexplode("keys").alias("place", "key")
    ).selectExpr("key", "before + place + 1 AS rank")


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    The runs are the leaves, and internal node n stores the run that lost the comparison between
    nodes 2n and 2n + 1. When the winning run advances, only its path to the root is recomputed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    num_leaves = len(iterators)
    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if num_leaves else None
    while num_leaves and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_leaves
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _assign_shards(
    block_bounds: DataFrame, fan_in: int, blocks_per_shard: int
) -> DataFrame:
    """Assign each block to every ``shard`` it overlaps in its output ``run``.

    A shard covers the key range ``[low, high)``, in which ``blocks_per_shard`` blocks start.
    """
    events = block_bounds.selectExpr(
        "run AS source",
        f"run DIV {fan_in} AS run",
        "first",
        "stack(2, first, 0, last, 1) AS (key, closes)",
    )
    aggregates = {"opened": running_sum(1 - col("closes"))}
    counted_events = with_running_aggregates(
        events, ["run"], ["key", "closes"], aggregates
    )
    shard = expr(f"(opened - closes) DIV {blocks_per_shard}")
    counted_events = write_through(counted_events.withColumn("shard", shard))

    splitters = counted_events.filter(f"closes = 0 AND opened % {blocks_per_shard} = 0")
    shard_bounds = splitters.selectExpr("run", "shard", "key AS low").join(
        splitters.selectExpr("run", "shard - 1 AS shard", "key AS high"),
        ["run", "shard"],
        "left",
    )
    overlapping_shards = explode(sequence(F.min("shard"), F.max("shard"))).alias(
        "shard"
    )
    return (
        counted_events.groupBy("run", "source", "first")
        .agg(overlapping_shards)
        .join(shard_bounds, ["run", "shard"])
    )


def _build_sorted_run(block_rows: int, chunk: pa.RecordBatch) -> dict:
    keys = chunk["key"].sort().to_pylist()
    return _split_into_blocks(keys, block_rows, head=keys[0])


def _merge_shard(block_rows: int, shard: pa.Table) -> Iterator[dict]:
    blocks = sorted(shard.to_pylist(), key=itemgetter("source", "first"))
    run, low, high = itemgetter("run", "low", "high")(blocks[0])

    def get_keys_in_range(run_blocks: Iterable[dict]) -> list[str]:
        keys = (key for block in run_blocks for key in block["keys"])
        return [key for key in keys if low <= key and (high is None or key < high)]

    runs = [
        get_keys_in_range(run_blocks)
        for _, run_blocks in groupby(blocks, itemgetter("source"))
    ]
    yield _split_into_blocks(list(merge_runs(runs)), block_rows, run=run)


def _split_into_blocks(keys: list[str], block_rows: int, **labels: str | int) -> dict:
    blocks = [
        keys[start : start + block_rows] for start in range(0, len(keys), block_rows)
    ]
    return {name: [label] * len(blocks) for name, label in labels.items()} | {
        "first": [block[0] for block in blocks],
        "last": [block[-1] for block in blocks],
        "size": list(map(len, blocks)),
        "keys": blocks,
    }
