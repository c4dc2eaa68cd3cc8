"""Second-pass LSH to find the remaining candidate pairs in a large candidate group (a *crowd*).

Pages generated from one template overlap too much for LSH bands to separate them. This pass
excludes the shingles found in most of a crowd (its *core*) and those unique to one member. For two
members to match, their remaining *varying* shingles must supply the overlap that the core cannot.
This gives a similarity threshold at which the varying shingles are sketched and banded again.

Members that could match on the core alone, and crowds that a second pass would not prune, fall back
to exact block-by-block search, skipping pairs within one component or with incompatible sizes.
"""

from fractions import Fraction
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    avg,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from auditframe.llm.chunks import lengths_to_offsets, map_chunks
from auditframe.llm.sketches import compute_band_hashes, shingle_sets
from auditframe.operators.joins import lookup
from auditframe.operators.scan import running_sum, with_running_aggregates
from auditframe.sources.scratch import write_through

_MEMBER_FIELDS = {
    "crowd": "bigint",
    "node": "bigint",
    "component": "bigint",
    "is_outsider": "boolean",
    "weight": "bigint",
    "n_shingles": "bigint",
    "reach": "bigint",
}
_FALSE_NEGATIVE_RATE = 1e-6
# Second-pass LSH search space: number of threshold levels, maximum band width and maximum bands.
_GRADES, _MAX_WIDTH, _MAX_BANDS = 32, 8, 8192
# Approximate cost of computing and shuffling one band hash, relative to shuffling one text.
_BAND_COST = 1 / 64
# Bytes budgeted per member when sizing chunks, so that wide sketches fit in memory.
_SKETCH_BYTES = 32 << 10


def assign_remaining_tiles(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    tile_bytes: int,
) -> DataFrame:
    """Assign tiles so each ``node`` shares a ``tile`` with its matches outside its ``component``.

    ``members`` provides each node's ``crowd``, ``weight``, ``n_shingles`` and ``is_outsider`` flag;
    ``texts`` provides its ``text``.
    """
    block_bytes = max(tile_bytes // 2, 1)
    member_texts = lookup(members.select("crowd", "node"), texts, "node")
    schema = "crowd bigint, node bigint, shingles array<bigint>"
    member_shingles = map_chunks(member_texts, partial(_shingle_chunk, width), schema)
    profiles = write_through(
        _build_member_profiles(members, member_shingles, threshold)
    )
    plans = write_through(_choose_lsh_params(profiles, block_bytes))

    is_banded = col("grade") >= col("least_grade")
    entries = write_through(
        _with_lsh_buckets(lookup(profiles, plans, "crowd").filter(is_banded))
    )
    entries = entries.select(*_MEMBER_FIELDS, explode("buckets").alias("bucket"))
    buckets = write_through(_find_unresolved_buckets(entries, block_bytes))
    # Plans rely on averages, which are wrong for multi-template crowds. Recheck against the buckets.
    lsh_costs = buckets.groupBy("crowd").agg(F.sum("dealt").alias("spent"))
    plans = write_through(
        plans.join(lsh_costs, "crowd", "left").filter("zeroifnull(spent) < dealt")
    )

    buckets = lookup(buckets, plans, "crowd", "left_semi")
    lsh_entries = lookup(
        entries, buckets, ["crowd", "bucket"], "left_semi"
    ).withColumns({"bucket": xxhash64("crowd", "bucket"), "seeks": lit(True)})
    exact_entries = lookup(profiles, plans, "crowd", "left").select(
        *_MEMBER_FIELDS,
        col("crowd").alias("bucket"),
        coalesce(~is_banded, lit(True)).alias("seeks"),
    )
    return _tile_buckets(
        write_through(lsh_entries.unionByName(exact_entries)), block_bytes
    )


def _shingle_chunk(width: int, chunk: pa.RecordBatch) -> dict:
    shingles, sizes = shingle_sets(chunk["text"], width)
    shingle_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), shingles.view(np.int64)
    )
    return {"crowd": chunk["crowd"], "node": chunk["node"], "shingles": shingle_lists}


def _build_member_profiles(
    members: DataFrame, member_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute size and similarity bounds per member, dropping members that cannot match.

    A match requires an overlap of ``threshold / (1 + threshold)`` times the sum of both set sizes,
    so a member's shared shingle count gives an upper bound (``reach``) on the size of its matches.
    The core contributes at most the mean of the pair's core shingle counts; ``varying`` shingles
    must supply the rest. The pair's lower ``grade`` is thus a lower bound on their similarity.
    """
    numerator, denominator = threshold.as_integer_ratio()
    crowd_stats = write_through(
        members.groupBy("crowd").agg(
            count("*").alias("all"), F.min("n_shingles").alias("least")
        )
    )
    exploded = member_shingles.select("crowd", explode("shingles").alias("shingle"))
    shared_shingles = write_through(
        exploded.groupBy("crowd", "shingle").count().filter("count > 1")
    )
    # A core is at most twice the size of its crowd's average shingle set.
    core_shingles = lookup(shared_shingles, crowd_stats, "crowd").filter(
        2 * col("count") > col("all")
    )
    cores = core_shingles.groupBy("crowd").agg(collect_list("shingle").alias("core"))
    non_core_col = explode(array_except("shingles", coalesce("core", array()))).alias(
        "shingle"
    )
    non_core_shingles = lookup(member_shingles, cores, "crowd", "left").select(
        "crowd", "node", non_core_col
    )
    member_stats = (
        lookup(non_core_shingles, shared_shingles, ["crowd", "shingle"], "left")
        .groupBy("crowd", "node")
        .agg(
            collect_list(when(isnotnull("count"), col("shingle"))).alias("varying"),
            count_if(isnull("count")).alias("own"),
            F.sum(col("count") - 1).alias("meetings"),
        )
    )

    size = col("n_shingles")
    n_varying = zeroifnull(array_size("varying"))
    n_shared = size - zeroifnull("own")
    min_overlap = (
        size * (numerator / (numerator + denominator)) - (n_shared - n_varying) / 2
    )
    min_similarity = (
        when(min_overlap <= 0, 0)
        .when(n_varying <= min_overlap, 1)
        .otherwise(min_overlap / (n_varying - min_overlap))
    )
    return (
        lookup(
            members.join(member_stats, ["crowd", "node"], "left"), crowd_stats, "crowd"
        )
        .withColumn(
            "reach", floor(n_shared * (numerator + denominator) / numerator) - size
        )
        .filter(
            (col("reach") >= col("least"))
            & (col("reach") * denominator >= size * numerator)
        )
        .select(
            *_MEMBER_FIELDS,
            coalesce("varying", array()).alias("varying"),
            least(floor(min_similarity * _GRADES), lit(_GRADES - 1)).alias("grade"),
            (zeroifnull("meetings") / (col("all") - 1)).alias("usual_overlap"),
        )
    )


def _sum_outsider_weight() -> Column:
    return F.sum(when(col("is_outsider"), col("weight")).otherwise(0))


def _estimate_shuffle_bytes(block_bytes: int) -> Column:
    """Estimate the bytes shuffled by exact search: one copy of the group per outsider block."""
    return (F.sum("weight") * (1 + _sum_outsider_weight() / block_bytes)).alias("dealt")


def _choose_lsh_params(profiles: DataFrame, block_bytes: int) -> DataFrame:
    """Choose the cheapest ``least_grade``, ``width`` and ``bands`` for each crowd.

    Crowds where no option beats exact search are omitted. Wider bands reduce false positives, but
    more bands are needed to preserve recall. Larger crowds therefore get wider bands, and a smaller
    fraction of their pairs collide.
    """
    avg_overlap = avg("usual_overlap")
    typical_similarity = zeroifnull(
        try_divide(avg_overlap, 2 * avg(F.size("varying")) - avg_overlap)
    )
    crowd_stats = profiles.groupBy("crowd").agg(
        _estimate_shuffle_bytes(block_bytes),
        F.sum("weight").alias("weight"),
        _sum_outsider_weight().alias("outside"),
        count_if("is_outsider").alias("outsiders"),
        typical_similarity.alias("usual"),
    )
    unbanded_weight = F.sum("held").over(
        Window.partitionBy("crowd").orderBy("grade")
    ) - col("held")
    grade_weights = profiles.groupBy("crowd", "grade").agg(
        F.sum("weight").alias("held")
    )
    param_grid = (
        grade_weights.select(
            "crowd",
            col("grade").alias("least_grade"),
            unbanded_weight.alias("unbanded"),
        )
        .filter("least_grade > 0")
        .withColumn("width", explode(sequence(lit(1), lit(_MAX_WIDTH))))
    )
    n_bands = ceil(
        log(_FALSE_NEGATIVE_RATE) / log1p(-F.pow(col("least_grade") / _GRADES, "width"))
    )
    collision_prob = F.pow("usual", "width")
    cost_per_band = least(lit(1), collision_prob * col("outsiders")) + _BAND_COST
    probe_bytes = n_bands * collision_prob * col("outside") + 2 * least(
        "unbanded", "outside"
    )
    cost = col("weight") * (n_bands * cost_per_band + probe_bytes / block_bytes)
    return (
        param_grid.join(crowd_stats, "crowd")
        .filter((n_bands <= _MAX_BANDS) & (cost < col("dealt")))
        .groupBy("crowd", "dealt")
        .agg(
            min_by(struct("least_grade", "width", n_bands.alias("bands")), cost).alias(
                "plan"
            )
        )
        .select("crowd", "dealt", "plan.*")
    )


def _with_lsh_buckets(members: DataFrame) -> DataFrame:
    """Add LSH ``buckets``, dropping members with no varying shingles to meet the needed overlap."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _MEMBER_FIELDS.items())
    eligible = members.filter(F.size("varying") > 0).select(
        *_MEMBER_FIELDS, "varying", "bands", "width"
    )
    return map_chunks(
        eligible, _band_chunk, f"{schema}, buckets array<bigint>", _SKETCH_BYTES
    )


def _band_chunk(chunk: pa.RecordBatch) -> dict:
    lsh_params = np.column_stack([chunk["bands"], chunk["width"]])
    buckets_by_row = {}
    for params in np.unique(lsh_params, axis=0):
        row_indices = np.flatnonzero((lsh_params == params).all(axis=1))
        varying = chunk["varying"].take(row_indices)
        shingles = varying.flatten().to_numpy()
        sizes = varying.value_lengths().to_numpy()
        buckets_by_row.update(
            zip(
                row_indices,
                compute_band_hashes(shingles.view(np.uint64), sizes, *params.tolist()),
            )
        )
    ordered_buckets = [buckets_by_row[row] for row in range(len(chunk))]
    return {name: chunk[name] for name in _MEMBER_FIELDS} | {"buckets": ordered_buckets}


def _find_unresolved_buckets(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Return multi-component buckets, deduplicated because similar pairs collide in many bands."""
    return (
        entries.groupBy("crowd", "bucket")
        .agg(
            _estimate_shuffle_bytes(block_bytes),
            (F.min("component") < F.max("component")).alias("is_mixed"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter("is_mixed")
        .dropDuplicates(["crowd", "members"])
    )


def _tile_buckets(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``bucket`` into blocks and create a tile per block pair that may hold a new match.

    A candidate pair needs an outsider, a member with ``seeks`` set, and each member's size within
    the other's ``reach``. Outsiders sort last, so their blocks only need to be paired with
    themselves and earlier blocks.
    """
    sort_cols = ["is_outsider", "seeks", "n_shingles", "reach", "node"]
    assignments = with_running_aggregates(
        entries, ["bucket"], sort_cols, {"block": running_sum("weight")}
    )
    assignments = write_through(
        assignments.withColumn("block", expr(f"block DIV {block_bytes}"))
    )
    blocks = assignments.groupBy("bucket", "block").agg(
        *(bool_or(flag).alias(flag) for flag in ("is_outsider", "seeks")),
        F.min("n_shingles").alias("least"),
        F.max("reach").alias("reach"),
    )
    blocks = write_through(blocks.select("bucket", struct("*").alias("one")))
    block_pairs = blocks.filter("one.is_outsider").join(
        blocks.toDF("bucket", "other"), "bucket"
    )
    tiles = block_pairs.filter(
        "other.block <= one.block AND (one.seeks OR other.seeks) "
        "AND one.least <= other.reach AND other.least <= one.reach"
    ).select(
        "bucket",
        xxhash64("bucket", "one.block", "other.block").alias("tile"),
        explode(array_distinct(array("one.block", "other.block"))).alias("block"),
    )
    return lookup(assignments, tiles, ["bucket", "block"]).select(
        "tile", "block", "node", "component"
    )
