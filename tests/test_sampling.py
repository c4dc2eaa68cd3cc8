"""Unit tests for the round-robin sampling operator."""

from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif

from auditframe import RoundRobin
from tests.draws import Case, assert_round_robin, group_by
from tests.support import create_df, rows_of, session_settings

ORDER = RoundRobin(["team"], "kind", ["id"], seed=7)
NUM_GROUPS = 6000


def skewed_df(spark):
    """Build ``NUM_GROUPS`` teams, each with nine rows of kind 'big' and one with a null kind."""
    return spark.range(NUM_GROUPS * 10).selectExpr(
        "id DIV 10 AS team", "IF(id % 10 < 9, 'big', NULL) AS kind", "id % 10 AS id"
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "", "a", "b"])),
        max_size=40,
    ),
    n=st.integers(0, 9),
)
def test_sample_is_round_robin_for_any_input(spark, rows, n):
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    sample_df = ORDER.sample(
        create_df(spark, "team int, kind string, id int", indexed_rows), n
    )
    samples = group_by(sample_df.collect(), lambda row: row.team)
    for team, team_rows in group_by(indexed_rows, lambda row: row[0]).items():
        cases = [Case("", row.id, row.kind) for row in samples[team]]
        assert_round_robin(
            samples[team], cases, [Case("", i, kind) for _, kind, i in team_rows], n
        )


def test_sampling_is_uniform_across_and_within_skewed_strata(spark):
    counts = dict(rows_of(ORDER.sample(skewed_df(spark), 1).groupBy("id").count()))
    assert counts.pop(9) == pytest.approx(NUM_GROUPS / 2, rel=0.06)
    assert list(counts.values()) == pytest.approx([NUM_GROUPS / 18] * 9, rel=0.2)


def test_weights_set_selection_probability_within_and_across_strata(spark):
    df = spark.range(NUM_GROUPS * 2).selectExpr(
        "id DIV 2 AS team", "id % 2 AS id", "1 + id % 2 * 2 AS w"
    )
    for kind_expr in ("'same'", "string(id)"):
        sampler = RoundRobin(["team"], "kind", ["id"], weight="w")
        sample_df = sampler.sample(df.selectExpr("*", f"{kind_expr} AS kind"), 1)
        assert sample_df.filter("w = 3").count() / NUM_GROUPS == pytest.approx(
            0.75, abs=0.025
        )


def test_copies_are_sampled_as_individual_rows(spark):
    # 9 of the 10 rows are copies, so two draws without replacement include the remaining row
    # with probability 0.2.
    df = spark.range(NUM_GROUPS * 2).selectExpr(
        "id DIV 2 AS team", "'same' AS kind", "id % 2 AS id", "1 + id % 2 * 8 AS copies"
    )
    sample_df = ORDER.shortlist(ORDER.issue_tickets_to_copies(df, "copies", 2), 2)
    assert sample_df.count() == 2 * NUM_GROUPS
    assert sample_df.filter("copies = 1").count() / NUM_GROUPS == pytest.approx(
        0.2, abs=0.025
    )


def test_incremental_sample_matches_full_sample(spark):
    df = spark.range(3000).selectExpr(
        "id % 100 AS team", "string(hash(id) % 3) AS kind", "id"
    )
    initial_df = ORDER.sample(df.filter("id < 1700"), 7).select(*df.columns)
    merged_df = ORDER.sample(initial_df.union(df.filter("id >= 1700")), 7)
    assert rows_of(merged_df) == rows_of(ORDER.sample(df.repartition(11), 7))


@pytest.mark.parametrize("max_rows_per_task", [1, 700])
def test_splitting_large_groups_across_tasks_preserves_queue_order(
    spark, max_rows_per_task
):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -1 ELSE id % 50 END AS team",
        "nullif(string(int(log2(1 + pmod(hash(id), 100)))), '5') AS kind",
        "id",
    )
    expected = rows_of(ORDER.queue(df))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert rows_of(ORDER.queue(df, max_rows_per_task)) == expected
    assert [row for row in expected if row[-1] <= 9] == rows_of(ORDER.sample(df, 9))


@pytest.mark.parametrize("max_rows_per_task", [1, 300, 10_000])
def test_distinct_queue_drops_only_exact_duplicates(spark, max_rows_per_task):
    df = spark.range(3000).selectExpr(
        "IF(id < 1000, 7, id % 700) AS id", "id > 2900 AS note"
    )
    df = df.selectExpr(
        "nullif(id % 20, 0) AS team", "nullif(id % 3, 0) AS kind", "id", "note"
    )
    df = df.withColumn("id", nullif("id", lit(5)))
    queue_df = ORDER.queue(df, max_rows_per_task, distinct=True)
    assert rows_of(queue_df) == rows_of(ORDER.sample(df.distinct(), 3000))
    assert ORDER.queue(df, max_rows_per_task).count() == 3000


def test_inclusion_probabilities_match_brute_force_enumeration(spark):
    stratum_sizes = [(1,), (4,), (1, 1, 1), (1, 2, 9), (2, 2, 3, 7)]
    teams = [(sizes, quota) for sizes in stratum_sizes for quota in range(9)]
    strata = [
        (team, str(kind), size, quota)
        for team, (sizes, quota) in enumerate(teams)
        for kind, size in enumerate(sizes)
    ]
    expected = []
    for sizes, quota in teams:
        orderings, counts = list(permutations(range(len(sizes)))), Counter()
        for ordering in orderings:
            counts.update(
                [k for rank in range(9) for k in ordering if rank < sizes[k]][:quota]
            )
        expected += [
            Fraction(counts[k], len(orderings) * size) for k, size in enumerate(sizes)
        ]
    strata_df = create_df(
        spark, "team int, kind string, size bigint, quota int", strata
    )
    actual = rows_of(
        ORDER.chances(strata_df, "size", "quota", 8), "team", "kind", "probability"
    )
    assert [probability for *_, probability in actual] == pytest.approx(
        list(map(float, expected))
    )
