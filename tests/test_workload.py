"""Tests for the workload matrix and the underlying pivot operator."""

import pytest

from auditframe import SchemaError, Store
from auditframe.operators.pivot import TooManyColumnsError, unpivot
from auditframe.workload.feeds import union_feeds
from auditframe.workload.matrix import build_matrix, unpivot_matrix, refresh_matrix
from tests.support import create_df, rows_of, session_settings

# All employee names in this file are fictional.
READING_ROWS = [
    ("Ann", "opened", 3, "mail"),
    ("Ann", "opened", 7, "mail"),
    ("ANN ", "closed", 4, "mail"),
    ("J.K]", "opened", 5, "mail"),
    ("Łoś", "opened", 2, "claims"),
    (None, "pending", 9, "mail"),
]


def create_readings_df(spark, rows):
    return create_df(
        spark, "employee string, aspect string, volume bigint, category string", rows
    )


def test_matrix_holds_max_volume_per_aspect_and_category(spark):
    matrix_df = build_matrix(create_readings_df(spark, READING_ROWS)).drop("category")
    assert matrix_df.columns == ["aspect", "ANN", "J.K]", "ŁOŚ"]
    assert rows_of(matrix_df) == [
        ("CLOSED", 4, None, None),
        ("OPENED", None, None, 2),
        ("OPENED", 7, 5, None),
        ("PENDING", None, None, None),
    ]


def test_union_feeds_matches_columns_by_position(spark):
    feed_df = create_df(
        spark,
        "person string, status string, requests int, area string",
        READING_ROWS[:2],
    )
    union_df = union_feeds([feed_df, create_readings_df(spark, READING_ROWS[2:])])
    assert union_df.dtypes == create_readings_df(spark, []).dtypes
    assert rows_of(union_df) == rows_of(create_readings_df(spark, READING_ROWS))


def test_union_feeds_rejects_wrong_column_count(spark):
    with pytest.raises(SchemaError, match="feed 2 has 3 columns"):
        union_feeds(
            [
                create_readings_df(spark, []),
                create_readings_df(spark, []).drop("aspect"),
            ]
        )


def test_special_employee_names_round_trip_as_column_names(spark):
    kelvin, dotted_i = "\N{KELVIN SIGN}", "İ"
    names = [
        "ASPECT",
        "ASPECT (2)",
        "CATEGORY",
        "EMPLOYEE",
        "VOLUME",
        "LOAD",
        "NULL",
        "_0",
        "*",
    ]
    names += ["A.B", "`", "A,B;{}()=", "'\"", "A\nB", " A"]
    names += ["K", kelvin, "I", dotted_i, "😀", "_METADATA"]
    rows = [(name, "new", volume, "mail") for volume, name in enumerate(names)]
    stored_df = Store(spark).save(
        "matrix", build_matrix(create_readings_df(spark, rows)).drop("category")
    )
    assert rows_of(unpivot_matrix(stored_df)) == sorted(
        ("NEW", name, n) for name, _, n, _ in rows
    )


def test_invalid_employee_names_produce_rows_but_no_columns(spark):
    rows = [(None, "a", 1, None), ("  ", "b", 1, None), ("x" * 129, None, 1, None)]
    matrix_df = build_matrix(create_readings_df(spark, rows))
    assert rows_of(matrix_df) == [(None, None), ("A", None), ("B", None)]
    assert unpivot_matrix(matrix_df).isEmpty()


def test_build_matrix_raises_when_pivot_limit_is_exceeded(spark):
    conf = {"spark.sql.pivotMaxValues": 2}
    with session_settings(spark, conf), pytest.raises(TooManyColumnsError):
        build_matrix(create_readings_df(spark, READING_ROWS))


def test_incremental_refresh_matches_full_build(spark):
    store = Store(spark)
    batches = [
        [(None, "nameless", 1, "mail")],
        [*READING_ROWS[1:4], ("Idle", "opened", None, "mail")],
        [*READING_ROWS, ("ann", "closed", 2**40, "mail")],
        [],
        READING_ROWS,
    ]
    for batch in batches:
        refresh_matrix(store, "matrix", create_readings_df(spark, batch))
    expected_df = build_matrix(
        create_readings_df(spark, [row for rows in batches for row in rows])
    )
    actual_df = store.read("matrix")
    assert actual_df.dtypes == expected_df.dtypes and rows_of(actual_df) == rows_of(
        expected_df
    )
    assert unpivot(actual_df, "employee", "volume").count() == 5 * 4


def test_failed_refresh_can_be_retried_without_earlier_readings(spark, monkeypatch):
    def build_failing_matrix(merged_df):
        return build_matrix(merged_df).selectExpr(
            "*", "string(raise_error('disk full')) AS fault"
        )

    store = Store(spark)
    initial_rows = rows_of(
        refresh_matrix(store, "matrix", create_readings_df(spark, READING_ROWS[:3]))
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr("auditframe.workload.matrix.build_matrix", build_failing_matrix)
        refresh_matrix(store, "matrix", create_readings_df(spark, READING_ROWS[3:]))
    assert rows_of(spark.read.parquet(f"{store.path}/matrix")) == initial_rows
    refreshed_df = refresh_matrix(
        store, "matrix", create_readings_df(spark, READING_ROWS[3:])
    )
    assert rows_of(refreshed_df) == rows_of(
        build_matrix(create_readings_df(spark, READING_ROWS))
    )
