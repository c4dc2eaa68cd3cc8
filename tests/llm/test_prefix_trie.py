"""Test the trie against brute-force prefix enumeration. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from auditframe.llm.prefix_trie import build_trie, describe_trie
from auditframe.operators import scan
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_nodes(chats: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]

    def describe_node(path: tuple) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        terminal_ids = ",".join(
            str(n) for n in ids_by_prefix[path] if len(chats[n]) == len(path)
        )
        return (
            ids_by_prefix[path][0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(ids_by_prefix[path]),
            parents.count(path),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sort_rows(map(describe_node, list(ids_by_prefix)))


def create_turns_df(spark, chats: dict[int, list[tuple]]):
    rows = [
        (n, 10 * pos, *turn)
        for n, chat in chats.items()
        for pos, turn in enumerate(chat)
    ]
    random.Random(1).shuffle(rows)
    return create_df(spark, TURNS_SCHEMA, rows)


@pytest.mark.parametrize(
    "block_turns, slice_rows", [(8, 100_000), (3, 5), (1, 100_000)]
)
def test_every_prefix_is_a_node_at_any_block_size(
    spark, monkeypatch, block_turns, slice_rows
):
    monkeypatch.setattr(scan, "SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("use", "r hi"),
        ("assistant", "hi"),
        ("assistant", "café 😀"),
    ]
    ids = rng.sample(range(-50_000, 100_000), 240)
    chats = {
        n: rng.choices(turns, [20, 1, 1, 2], k=rng.randint(0, 18)) for n in ids[:160]
    }
    chats |= dict.fromkeys(ids[160:], turns[:3])

    conv_ids_df = create_df(
        spark, "conv_id bigint", [(n,) for n in [*ids, *ids[:9], None]]
    )
    trie = build_trie(
        create_turns_df(spark, chats), conv_ids_df, block_turns=block_turns
    )
    assert (
        rows_of(describe_trie(trie)) == reference_trie_nodes(chats)
        and [] in chats.values()
    )


def test_edge_case_turns_round_trip_through_trie(spark):
    long_text = "so " * 200_000
    rows = [
        (1, 5, "assistant", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (None, 0, "user", ""),
    ]
    rows += [(3, 0, "user", "tied"), (3, 0, "system", "tied"), (3, 0, "user", "tied")]
    chats = {
        1: [("", ""), ("assistant", long_text)],
        2: [("", "")],
        3: [("system", "tied"), ("user", "tied"), ("user", "tied")],
    }
    trie = build_trie(
        with_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, rows), "size", "node", "position", "high"
        )
    )
    assert rows_of(describe_trie(trie)) == reference_trie_nodes(chats)

    rows_by_node = {
        row.node: row for row in trie.nodes.join(trie.contents, "node").collect()
    }
    for conv_id, node in rows_of(trie.ends, "conv_id", "node"):
        turns = []
        while node_row := rows_by_node.get(node):
            turns = [(node_row.role, node_row.text), *turns]
            node = node_row.parent
        assert turns == chats[conv_id]


def test_handles_conversations_spanning_thousands_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(scan, "SLICE_ROWS", 5000)
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id = 30001) AS text",
    )
    nodes = build_trie(turns, size=lit(2)).nodes
    boundary_nodes = nodes.filter("depth = 0 OR n_children <> 1")
    assert nodes.count() == 25_001
    assert rows_of(
        boundary_nodes, "depth", "conv_id", "n_children", "n_leaves", "saved"
    ) == [
        (0, 0, 1, 2, 30_000),
        (15_000, 0, 2, 2, 2),
        (20_000, 0, 0, 1, 0),
        (20_000, 1, 0, 1, 0),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert describe_trie(build_trie(create_df(spark, TURNS_SCHEMA, []))).collect() == []
