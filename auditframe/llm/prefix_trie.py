"""A trie of conversation prefixes, used to measure the savings from prefix caching or packing.

Each conversation is split into *segments*: rows with one turn id column per position in a block of
turns. A ROLLUP over these columns aggregates all prefixes of the block at once, and the grouping id
gives the prefix length. Later blocks are grouped by their *anchor*, the node at which the previous
block ended, so the same aggregation handles conversations of any length.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from auditframe.llm.conversations import (
    HASH_HALVES,
    pack_hash_halves,
    turn_hash_term,
    turn_digest,
    with_prefix_hashes,
)
from auditframe.llm.expressions import or_empty
from auditframe.operators.joins import lookup
from auditframe.sources.scratch import write_through

# Lists of conversation ids are shuffled in chunks of at most 2**14 ids.
_PIECE_BITS = 14
_DIGESTS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """Conversations with each shared prefix stored once. A ``node`` is identified by 16 bytes.

    Attributes:
        nodes: One row per ``node`` with its ``depth``, ``parent``, ``size`` (of its last turn),
            ``n_convs`` (conversations with this prefix), ``conv_id`` (their smallest id),
            ``parent_conv_id`` (the same for its parent) and ``n_children``. Over the subtree rooted
            at the node, ``n_leaves`` counts the leaves and ``saved`` sums ``(n_convs - 1) * size``.
        ends: One row per ``conv_id`` with its terminal ``node``, its ``depth`` and its ``size``.
        contents: The ``role`` and ``text`` of the last turn of each non-root ``node``. Texts are
            shuffled only if this table is used.
    """

    nodes: DataFrame
    ends: DataFrame
    contents: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    block_turns: int = 8,
) -> Trie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct prefix of d (role, text) pairs is a node of depth d, under a root with no text.
    ``conversations`` may list additional ``conv_id`` values, which have no turns and end at the
    root. ``size`` measures a turn, by default in code points; pass a token count if available.
    ``block_turns`` is the number of columns rolled up, and doesn't affect the result.

    A null role or text is treated as empty, a null size as 0, and a null ``turn`` sorts first. Ties
    are broken by role and text hash, and duplicate rows count as separate turns. Turns with a null
    ``conv_id`` are dropped. Texts are never truncated, and a conversation may have any number of
    turns. Other columns are ignored, and empty input produces no nodes.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("a block has from 1 to 32 turns")
    role, text = or_empty("role"), or_empty("text")
    valid_turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        turn_digest(role, text).alias("digest"),
        zeroifnull(F.length(text) if size is None else size)
        .cast("bigint")
        .alias("size"),
    )
    hashed_turns = with_prefix_hashes(write_through(valid_turns.drop("text")))
    segments = _build_segments(hashed_turns, conversations, block_turns)
    ends = write_through(
        segments.groupBy("conv_id").agg(
            pack_hash_halves(bit_xor).alias("node"),
            *(F.sum(name).alias(name) for name in ("depth", "size")),
        )
    )

    node_id = pack_hash_halves(
        lambda half: col(half).bitwiseXOR(turn_hash_term(half))
    ).alias("node")
    texts = valid_turns.select("digest", "role", "text").distinct()
    contents = lookup(
        hashed_turns.select(node_id, "digest").distinct(), texts, "digest"
    ).drop("digest")
    return Trie(
        _with_parent_and_child_stats(_build_nodes(segments, ends, block_turns)),
        ends,
        contents,
    )


def _build_segments(
    hashed_turns: DataFrame, conversations: DataFrame | None, block_turns: int
) -> DataFrame:
    """Return one row per block with its ``anchor``, ``turns``, and hash, depth and size deltas."""
    turn_id = struct(
        *(turn_hash_term(half).alias(half) for half in HASH_HALVES), "size"
    ).alias("id")
    segments = write_through(
        hashed_turns.groupBy(
            "conv_id", expr(f"position DIV {block_turns}").alias("block")
        ).agg(
            F.min(struct("position", "start", *HASH_HALVES)).alias("anchor"),
            sort_array(collect_list(struct("position", turn_id)))["id"].alias("turns"),
            *(bit_xor(turn_hash_term(half)).alias(half) for half in HASH_HALVES),
            count("*").alias("depth"),
            F.sum("size").alias("size"),
        )
    )
    if conversations is None:
        return segments
    root = struct(*(lit(0).alias(name) for name in ("position", "start", *HASH_HALVES)))
    conv_ids = conversations.select("conv_id").dropna().distinct()
    empty_convs = conv_ids.join(segments.filter("block = 0"), "conv_id", "left_anti")
    all_segments = segments.unionByName(
        empty_convs.withColumn("anchor", root), allowMissingColumns=True
    )
    return all_segments.fillna(0, [*HASH_HALVES, "depth", "size"])


def _build_nodes(segments: DataFrame, ends: DataFrame, block_turns: int) -> DataFrame:
    """Compute node and subtree statistics in two rollups, regardless of trie depth.

    The first attributes each node to the smallest ``conv_id`` passing through it. All nodes in a
    subtree are attributed to conversations passing through its root, so the second can sum them by
    conversation. The unattributed part of a conversation is the prefix ``shared`` with one of a
    smaller id, which is the amount it saves.
    """
    lengths = ends.selectExpr("conv_id", "depth AS length")
    prefixes = _aggregate_by_node(
        lookup(segments, lengths, "conv_id"),
        block_turns,
        F.max("length").alias("longest"),
    )
    attributions = prefixes.selectExpr(
        "conv_id", "-size AS size", "longest = depth AS is_leaf"
    )
    conv_stats = (
        attributions.union(ends.select("conv_id", "size", lit(False)))
        .groupBy("conv_id")
        .agg(F.sum("size").alias("shared"), count_if("is_leaf").alias("leaves"))
    )
    nodes = _aggregate_by_node(
        lookup(segments, conv_stats, "conv_id"),
        block_turns,
        count("*").alias("n_convs"),
        F.sum("leaves").alias("n_leaves"),
        (F.sum("shared") - min_by("shared", "conv_id")).alias("shared"),
    )
    saved = col("shared") - (col("n_convs") - 1) * col("size_above")
    return write_through(nodes.withColumn("saved", saved).drop("shared", "size_above"))


def _aggregate_by_node(
    segments: DataFrame, block_turns: int, *aggregates: Column
) -> DataFrame:
    """Aggregate the conversations through each node, and add its id, parent, depth and sizes."""
    names = [f"turn_{n}" for n in range(block_turns)]
    columns = list(map(col, names))
    anchor = col("anchor")
    width = col("width")
    groups = (
        segments.withColumns({name: get("turns", n) for n, name in enumerate(names)})
        .rollup("anchor", *names)
        .agg(
            (block_turns - bit_count(grouping_id())).alias("width"),
            F.min("conv_id").alias("conv_id"),
            *aggregates,
        )
    )
    # Drop groups that extend past their conversations' ends or duplicate a later block's anchor.
    # Both predicates use only grouping columns, so Spark pushes them below the shuffle.
    n_non_null = sum(column.isNotNull().cast("int") for column in columns)
    prefixes = groups.filter(
        (n_non_null == width) & ((width > 0) | (anchor["position"] == 0))
    )

    def get_prefix_values(field: str, length: Column) -> list[Column]:
        return [
            when(length > n, column[field]).otherwise(0)
            for n, column in enumerate(columns)
        ]

    def hash_prefix(length: Column) -> Column:
        return pack_hash_halves(
            lambda half: reduce(_xor, get_prefix_values(half, length), anchor[half])
        )

    node_columns = {
        "node": hash_prefix(width),
        "parent": when(width > 0, hash_prefix(width - 1)),
        "depth": anchor["position"] + width,
        "size": zeroifnull(coalesce(*reversed(columns))["size"]),
        "size_above": sum(get_prefix_values("size", width - 1), anchor["start"]),
    }
    return prefixes.withColumns(node_columns).drop("anchor", "width", *names)


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _with_parent_and_child_stats(nodes: DataFrame) -> DataFrame:
    child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    nodes_with_counts = nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    return lookup(nodes_with_counts, parents, "parent", "left")


def describe_trie(trie: Trie) -> DataFrame:
    """Summarise each node, keyed by its smallest ``conv_id`` and depth. Requires integer ids.

    ``saved_tokens`` is the total saving in the node's subtree. ``ends_sha256`` fingerprints the
    conversations that end at the node: the SHA-256 of their comma-separated ids in ascending
    order, or of the empty string if there are none.
    """
    return trie.nodes.join(_compute_end_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def _compute_end_digests(ends: DataFrame) -> DataFrame:
    """Hash the sorted ids of the conversations that end at each node.

    Long lists are sorted and serialised in parallel chunks. Hashing is sequential, so the chunks
    are then streamed through it in order.
    """
    ids = (
        array_join(sort_array(collect_list("conv_id")), ",").cast("binary").alias("ids")
    )
    chunks = ends.groupBy(
        "node", shiftright("conv_id", _PIECE_BITS).alias("piece")
    ).agg(ids)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(node: bytes, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            digest.update(b"," + chunk["ids"])
        return {"node": node, "ends_sha256": digest.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        hash_chunks(node, chunks) for node, chunks in groupby(rows, itemgetter("node"))
    )
    while buffer := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(buffer)
