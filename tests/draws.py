"""Helpers for validating round-robin samples without Spark."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from auditframe.audit import queries
from auditframe.specs import sql_of
from tests.support import connect_duckdb


class Case(NamedTuple):
    pool: str
    candidate_id: int
    claim_type: str | None


def group_by(items: Iterable, key: Callable) -> defaultdict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def load_roles(folder: str) -> dict[str, str]:
    return dict(connect_duckdb(folder).sql(sql_of(queries.audit_roster)).fetchall())


def load_cases(
    folder: str, with_copies: bool = False
) -> defaultdict[tuple, list[Case]]:
    """Load all candidates using the SQL specification, grouped by period and employee."""
    cases = defaultdict(list)
    for row in connect_duckdb(folder).sql(sql_of(queries.candidate_pools)).fetchall():
        pool, candidate_id, period, employee, claim_type, _, copies = row
        cases[period, employee] += [Case(pool, candidate_id, claim_type)] * (
            copies if with_copies else 1
        )
    return cases


def assert_round_robin(
    rows: list, sampled_cases: list[Case], pool: list[Case], quota: int
) -> None:
    """Assert that a stage's ``rows``, one per sampled case, are drawn round-robin from ``pool``."""
    assert len(sampled_cases) == min(quota, len(pool))
    assert not Counter(sampled_cases) - Counter(pool)
    sorted_draws = sorted(zip(rows, sampled_cases), key=lambda pair: pair[0].draw_no)
    assert [row.draw_no for row, _ in sorted_draws] == list(range(1, len(rows) + 1))

    stratum_sizes = Counter(case.claim_type for case in pool)
    draw_counts = Counter()
    for row, case in sorted_draws:
        eligible_counts = [
            draw_counts[key]
            for key, size in stratum_sizes.items()
            if draw_counts[key] < size
        ]
        assert draw_counts[case.claim_type] == min(
            eligible_counts
        ), "a claim type was passed over"
        draw_counts[case.claim_type] += 1
        assert "turn" not in row or row.turn == draw_counts[case.claim_type]
