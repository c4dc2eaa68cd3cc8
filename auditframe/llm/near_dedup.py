"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes whose sketches
match in a band share a *bucket*, and overlapping buckets are grouped into a *candidate cluster*
(the ``crowd`` column). Only connected components matter, so candidate pairs are never materialised.
A cluster's texts are sent to a task once, as a *tile*, where just enough edges are verified to
merge its components.

A cluster too large for one tile is randomly split across several, and reshuffled for as long as
that keeps merging components. :mod:`auditframe.llm.crowds` then finds the tiles in which the
remaining components could share an edge.
"""

import logging
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from auditframe.llm.chunks import (
    as_arrow_schema,
    matrix_to_lists,
    iter_chunks,
    map_chunks,
)
from auditframe.llm.crowds import assign_remaining_tiles
from auditframe.llm.documents import DOC_KEY, select_keyed_texts, without
from auditframe.llm.sketches import (
    compute_band_hashes,
    split_shingle_sets,
    shingle_sets,
    find_spanning_edges,
)
from auditframe.operators.graph import connected_components
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import write_through

_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash int, weight bigint, n_shingles bigint, digest binary, "
    "buckets array<bigint>"
)
_SEARCH_RESULT_SCHEMA = "texts int, screened bigint, verified bigint, ones array<bigint>, others array<bigint>"
_SEARCHES_PER_BATCH = 256
# Overhead added to each node's text size, which caps the number of short texts in a tile.
_NODE_BYTES = 1024
# Fraction of one tile replicated to the cluster's other tiles, to connect components across tiles.
_ANCHOR_SHARE = 1 / 16

_log = logging.getLogger(__name__)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_width: int = 6,
    tile_bytes: int = 24 << 20,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is the 64-bit hash of ``shingle_words`` ASCII-lowercased words, or of all words in a
    shorter text. Every edge is verified against the full sets. The false negative rate for a pair
    of similarity s is about ``(1 - s ** band_width) ** bands``: by default 5 in a million at 0.8,
    and 6 in a billion at 0.85. Re-banding a cluster adds one in a million. Reduce ``band_width``
    for a lower threshold. Each task compares about ``tile_bytes`` of text at a time.

    Returns each row's key, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its
    connected component) and ``kept`` (true if that id is its own). Rows with a null id, null text
    or no words are never matched and always kept. Very long texts are not truncated, even if they
    exceed the tile size. Duplicate rows get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_width, tile_bytes) < 1:
        raise ValueError("the threshold must be in (0, 1], and all sizes positive")
    texts = select_keyed_texts(docs)
    weighted_texts = texts.withColumn(
        "weight", octet_length("text").cast("bigint") + _NODE_BYTES
    )
    sketch_fn = partial(_compute_chunk_signatures, shingle_words, bands, band_width)
    sketches = write_through(map_chunks(weighted_texts, sketch_fn, _SKETCH_SCHEMA))

    is_comparable = isnotnull("doc_id") & (col("n_shingles") > 0)
    nodes = write_through(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(F.min(struct(*DOC_KEY, "weight", "n_shingles", "buckets")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    labelled = nodes.join(
        _components(nodes, texts, shingle_words, exact_threshold, tile_bytes),
        "node",
        "left",
    )
    labelled = labelled.select(
        "digest", "doc_id", coalesce("component", "node").alias("component")
    )
    min_doc_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    digest_components = lookup(labelled, min_doc_ids, "component").select(
        "digest", "component_id"
    )

    component_id = when(is_comparable, col("component_id")).otherwise(col("doc_id"))
    return lookup(sketches, digest_components, "digest", "left").select(
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the rows with the smallest id in each :func:`find_near_duplicates` component."""
    return without(docs, find_near_duplicates(docs, **options).filter(~col("kept")))


def _compute_chunk_signatures(
    width: int, bands: int, band_width: int, chunk: pa.RecordBatch
) -> dict:
    shingles, sizes = shingle_sets(chunk["text"], width)
    return {name: chunk[name] for name in (*DOC_KEY, "weight")} | {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in split_shingle_sets(shingles, sizes)
        ],
        "buckets": matrix_to_lists(
            compute_band_hashes(shingles, sizes, bands, band_width)
        ),
    }


def _components(
    nodes: DataFrame,
    all_texts: DataFrame,
    width: int,
    threshold: Fraction,
    tile_bytes: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""
    members = write_through(_assign_candidate_clusters(nodes, tile_bytes))
    candidates = write_through(
        nodes.join(members, "node", "left_semi").select(*DOC_KEY, "node")
    )
    texts = all_texts.join(
        broadcast_if_small(candidates, candidates.count()), list(DOC_KEY)
    )
    texts = write_through(texts.select("node", "text").dropDuplicates(["node"]))

    def merge_components(components: DataFrame, assignments: DataFrame) -> DataFrame:
        edges = _find_component_edges(
            lookup(assignments, texts, "node"), width, threshold
        )
        return write_through(connected_components(components.union(edges)))

    components = members.select("node", "component").limit(0)
    for iteration in count():
        components = merge_components(
            components, _assign_tiles(members.filter("is_due"), iteration)
        )
        members = write_through(
            _filter_unresolved_clusters(
                members.filter("tiles > 1"), components, tile_bytes
            )
        )
        n_unresolved, n_to_reshuffle = members.agg(
            F.count("*"), count_if("is_due")
        ).first()
        if not n_unresolved:
            return components
        if not n_to_reshuffle:
            return merge_components(
                components,
                assign_remaining_tiles(members, texts, width, threshold, tile_bytes),
            )


def _assign_candidate_clusters(nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Return one row per cluster (``crowd``) and ``node``, with the cluster's number of ``tiles``.

    Nodes are ranked by the total size of their shared buckets. The maximum rank is propagated from
    nodes to buckets, back to nodes and to buckets again, and then identifies the bucket's cluster.
    Similar documents thus cluster around their most representative member, while random collisions
    cannot chain the whole corpus together. Each bucket belongs to one cluster, and few nodes belong
    to several.
    """
    rank = col("rank")
    node_window = Window.partitionBy("node")

    def with_bucket_max(entries: DataFrame, value_col: str) -> DataFrame:
        bucket_max = entries.groupBy("bucket").agg(F.max(value_col).alias("best"))
        return lookup(entries.drop("best"), bucket_max, "bucket")

    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    rank_expr = (F.sum("count").over(node_window) + xxhash64("node") / 2.0**64).alias(
        "rank"
    )
    entries = write_through(
        lookup(entries, shared_buckets, "bucket").select("bucket", "node", rank_expr)
    )
    entries = with_bucket_max(entries, "rank").withColumn(
        "best", F.max("best").over(node_window)
    )
    members = write_through(
        with_bucket_max(write_through(entries), "best")
        .select(xxhash64("best").alias("crowd"), "node", "rank")
        .distinct()
        .join(nodes.select("node", "weight", "n_shingles"), "node")
    )
    cluster_stats = members.groupBy("crowd").agg(
        ceil(F.sum("weight") / tile_bytes).alias("tiles"),
        F.count("*").alias("groups"),
        F.max(rank).alias("best"),
    )
    initial_state = {
        "component": col("node"),
        "is_head": rank == col("best"),
        "is_due": lit(True),
    }
    return (
        lookup(members, cluster_stats, "crowd")
        .withColumns(initial_state)
        .drop("rank", "best")
    )


def _assign_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Assign each member to a random ``tile`` of its cluster.

    The top-ranked member and a few anchors are replicated to every tile.
    """
    position = (xxhash64(lit(seed), "node") / 2.0**64 + 0.5) * col("tiles")
    all_blocks = sequence(lit(0), col("tiles") - 1)
    blocks = when(col("is_head") | (position < _ANCHOR_SHARE), all_blocks)
    assigned = members.withColumn(
        "block", explode(blocks.otherwise(array(floor(position))))
    )
    return assigned.select(
        xxhash64("crowd", "block").alias("tile"), "block", "node", "component"
    )


def _filter_unresolved_clusters(
    members: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Keep the clusters that still have more than one component.

    ``is_outsider`` flags members outside the largest component by weight. ``is_due`` requests
    another reshuffle if the last one cut the component count by at least 10% and those members
    still exceed one tile.
    """
    labelled = members.drop("component").join(components, "node", "left")
    labelled = write_through(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_weights = labelled.groupBy("crowd", "component").agg(
        F.sum("weight").alias("weight")
    )
    cluster_stats = component_weights.groupBy("crowd").agg(
        F.count("*").alias("left"),
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    state = {
        "is_outsider": col("component") != col("heaviest"),
        "is_due": (col("left") <= 0.9 * col("groups")) & (col("outside") > tile_bytes),
        "groups": col("left"),
    }
    unresolved = lookup(labelled, cluster_stats.filter("left > 1"), "crowd")
    return unresolved.withColumns(state).drop("left", "heaviest", "outside")


def _find_component_edges(
    tiled_texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Search each ``tile`` for near duplicates and return the edges found between components."""
    tiles = tiled_texts.select("tile", "block", "component", "text").repartition("tile")
    search_fn = partial(
        _search_tiles, width, threshold, as_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    results = write_through(
        tiles.sortWithinPartitions("tile").mapInArrow(search_fn, _SEARCH_RESULT_SCHEMA)
    )
    if _log.isEnabledFor(logging.INFO):
        metrics = (
            results.groupBy().sum("texts", "screened", "verified").fillna(0).first()
        )
        _log.info("%d texts dealt, %d pairs screened, %d verified", *metrics)
    return results.select(inline(arrays_zip("ones", "others")))


def _search_tiles(
    width: int,
    threshold: Fraction,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows(chunk: pa.RecordBatch) -> Iterator[tuple]:
        sets = split_shingle_sets(*shingle_sets(chunk["text"], width))
        return zip(
            *(chunk[name].to_pylist() for name in ("tile", "block", "component")), sets
        )

    def search_tile(tile_rows: Iterator[tuple]) -> dict:
        _, blocks, components, sets = zip(*tile_rows)
        # In a two-block tile, compare only across blocks. Each block's own tile covers the rest.
        sides = np.array(blocks) if len(set(blocks)) > 1 else None
        return find_spanning_edges(
            list(sets), np.array(components), threshold, sides
        ) | {"texts": len(sets)}

    rows = (row for chunk in iter_chunks(batches) for row in iter_shingled_rows(chunk))
    results = (search_tile(tile_rows) for _, tile_rows in groupby(rows, itemgetter(0)))
    while buffer := list(islice(results, _SEARCHES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(buffer, schema)
