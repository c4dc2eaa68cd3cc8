"""Tests for row numbering, joins, unions and graph algorithms against pure Python references."""

import random
from collections import Counter

import pytest

from auditframe.functions.text import collate_case_insensitive
from auditframe.operators import joins
from auditframe.operators.graph import connected_components, page_rank
from auditframe.operators.joins import lookup
from auditframe.operators.numbering import number_rows
from auditframe.operators.stacking import union_with_schema
from auditframe.sources.schemas import BIGINT, TEXT, schema
from tests.support import create_df, rows_of, session_settings


def test_row_numbers_are_consecutive_across_uneven_partitions(spark):
    df = spark.range(0, 1000, numPartitions=20).filter("id >= 100 AND id % 250 < 70")
    numbered_df, count = number_rows(df, "n", start=2**40)
    assert (
        rows_of(numbered_df, "n") == [(2**40 + n,) for n in range(count)]
        and count == 210
    )


def test_row_numbers_follow_sort_order_when_skewed_key_spans_partitions(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "IF(id % 3 > 0, 7, hash(id)) AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df, _ = number_rows(df, "n", order_by=["key"])
    assert rows_of(numbered_df, "n", "key") == [
        (n + 1, *row) for n, row in enumerate(rows_of(df))
    ]
    partition_sizes = Counter(rows_of(numbered_df.selectExpr("spark_partition_id()")))
    assert max(partition_sizes.values()) < 2000


def test_lookup_null_safe_join_is_opt_in(spark):
    df = create_df(spark, "k string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert rows_of(lookup(df, lookup_df, "k", "left")) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert rows_of(lookup(df, lookup_df, "k", null_is_key=True)) == [
        (None, 2),
        ("a", 1),
    ]
    assert rows_of(lookup(df, lookup_df, "k", "left_anti")) == [(None,), ("",)]


def test_union_aligns_names_types_and_collations_by_position(spark):
    first_df = create_df(spark, "a string, b int", [("x", 1), ("x", 1)])
    second_df = create_df(spark, "b string, a bigint", [("X", 2**40)])
    dfs = [
        first_df.select(collate_case_insensitive("a"), "b"),
        second_df.select(collate_case_insensitive("b", "UNICODE"), "a"),
    ]
    union_df = union_with_schema(schema(name=TEXT, volume=BIGINT), dfs)
    assert union_df.dtypes == [("name", "string"), ("volume", "bigint")]
    assert rows_of(union_df) == [("X", 2**40), ("x", 1), ("x", 1)]


def reference_connected_components(edges) -> list[tuple]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted(labels.items())


def test_connected_components_on_chains_stars_cycles_and_random_edges(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((n, n + 1) for n in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, n) for n in range(2000, 3000) if n != 2500),
        *[(3000, 3001), (3001, 3000), (3001, 3002), (3002, 3000)],
        *(tuple(rng.sample(range(4000, 4400), 2)) for _ in range(220)),
    ]
    components_df = connected_components(create_df(spark, "one int, other int", edges))
    assert rows_of(components_df) == reference_connected_components(edges)


def test_long_chain_is_single_connected_component(spark):
    edges_df = spark.range(10_000).selectExpr("id AS one", "id + 1 AS other")
    assert rows_of(connected_components(edges_df).groupBy("component").count()) == [
        (0, 10_001)
    ]


def reference_pagerank(edges, iterations) -> list[float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return list(scores.values())


@pytest.mark.parametrize(
    "edges, broadcast_limit",
    [
        (
            [("a", "b", 1), ("b", "a", 5), ("c", "a", 1), ("b", "", 2), ("c", "d", 3)],
            10,
        ),
        ([("a", "b", 1), ("b", "a", 5), ("c", "a", 1), ("b", "", 2), ("c", "d", 3)], 0),
        ([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], 10),
    ],
    ids=["dead ends", "too large to broadcast", "no dead ends"],
)
def test_page_rank_matches_reference_implementation(
    spark, monkeypatch, edges, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    scores = page_rank(
        create_df(spark, "source string, target string, weight bigint", edges), 7
    )
    assert [score for _, score in rows_of(scores)] == pytest.approx(
        reference_pagerank(edges, 7)
    )
