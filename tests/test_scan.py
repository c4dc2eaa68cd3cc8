"""Test running aggregates against a Python loop, for single-slice and multi-slice groups."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from auditframe.analytics.queries import monetary_unit_sample
from auditframe.controls.queries import double_payouts
from auditframe.operators import scan
from auditframe.operators.scan import (
    running_count,
    running_max,
    running_sum,
    running_xor,
    with_running_aggregates,
)
from auditframe.specs import sql_of
from tests.draws import group_by
from tests.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    rows_of,
    write_tables,
)
from tests.worlds import payment

ROW_SCHEMA = "team string, day int, amount bigint"


@pytest.mark.parametrize("slice_rows", [100_000, 20])
def test_running_aggregates_accumulate_in_order_per_group(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(scan, "SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    group_sizes = {"hot": 700, None: 45, "": 20, "small": 1}
    rows = [
        (team, day, rng.choice([None, *range(-9, 99)]))
        for team, size in group_sizes.items()
        for day in [None, *range(size - 1)]
    ]
    expected = []
    for team_rows in group_by(rows, lambda row: row[0]).values():
        total, max_amount, checksum = 0, None, 0
        for index, (team, day, amount) in enumerate(team_rows):
            expected.append((team, day, amount, index, total, max_amount, checksum))
            if amount is not None:
                total = total + amount
                checksum = checksum ^ (amount * index)
                max_amount = amount if max_amount is None else max(max_amount, amount)

    rng.shuffle(rows)
    result_df = with_running_aggregates(
        create_df(spark, ROW_SCHEMA, rows),
        ["team"],
        ["day"],
        {
            "number": running_count(),
            "sum": running_sum("amount"),
            "max": running_max("amount"),
        },
        {"mixed": running_xor(col("amount") * col("number"))},
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_tied_rows_get_unique_row_numbers(spark, monkeypatch):
    monkeypatch.setattr(scan, "SLICE_ROWS", 50)
    df = spark.range(0, 1000, numPartitions=7).selectExpr("'one' AS team", "1 AS day")
    numbered_df = with_running_aggregates(
        df, ["team"], ["day"], {"number": running_count()}
    )
    assert rows_of(numbered_df, "number") == [(n,) for n in range(1000)]


@pytest.mark.parametrize("query", [double_payouts, monetary_unit_sample])
def test_series_and_running_totals_continue_across_slices(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(scan, "SLICE_ROWS", 7)
    rng = random.Random(1)
    day = date(2019, 1, 1)
    payments = []
    for payment_id in rng.sample(range(1000), 400):
        day += timedelta(rng.choice([0] * 30 + [1, 14, 15]))
        amount = rng.choice([12_500] * 6 + [250_000, "0.01"])
        payments.append(payment(payment_id, "E1", payout=amount, day=str(day)))
    folder = write_tables(tmp_path, payments=payments + payments[:30])
    assert_matches_sql(query(spark, folder), sql_of(query), folder)
