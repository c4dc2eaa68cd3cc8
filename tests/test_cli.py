"""End-to-end CLI tests: argument parsing, output tables and exit codes."""

import pytest
from pyspark.errors import AnalysisException

from auditframe import Ledger, Store
from auditframe.cli import EXIT_REJECTED, main
from tests.support import rows_of, write_rows
from tests.worlds import make_messy_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *args) -> int:
    return main([*command.split(), *map(str, args)])


def test_ledger_lifecycle(spark, team, tmp_path, capsys):
    ledger_args = ("--ledger", tmp_path / "ledger")
    job_args = ("--sources", team, *ledger_args)
    with pytest.raises(FileNotFoundError, match="no ledger"):
        run("audit --month 201909", *job_args)

    assert run("import-history", *job_args) == 0
    ledger = Ledger(spark, str(ledger_args[1]))
    assert run("dry-run --month 201909", *job_args) == 0
    assert run("audit --month 201909", *job_args) == 0
    assert "for 201909 committed: 20 cases drawn" in capsys.readouterr().out
    assert run("audit --month 201909", *job_args) == EXIT_REJECTED
    assert run("dry-run --month 201909", *job_args) == EXIT_REJECTED
    assert (
        run(
            "audit --month 201909 --redraw --cap 2 --quota fast_track=0/fill", *job_args
        )
        == 0
    )
    counters = rows_of(
        ledger.outputs()[1], "employee", "fast_track", "refusal", "total_cases"
    )
    assert (counters[0], counters[4]) == (("E1", 0, 2, 2), ("M1", 2, 0, 2))

    assert run("backfill --legacy", *job_args) == 0
    assert run("delete-month 201909", *ledger_args) == 0
    assert run("compact audit_history", *ledger_args) == 0
    assert run("migrate-amounts", *ledger_args) == 0
    assert ledger.periods() == {201908, 201910}
    assert ("requested_amount", "decimal(18,2)") in ledger.outputs()[0].dtypes
    capsys.readouterr()
    assert run("query run_history", *ledger_args) == 0
    assert capsys.readouterr().out.count("committed") == 3
    assert run("reset", *ledger_args) == 0
    assert ledger.periods() == set() and not list(
        ledger_args[1].glob("*_history/**/*.parquet")
    )


def test_runs_shows_error_codes_for_failed_runs(tmp_path, capsys):
    assert run("reset --ledger", tmp_path) == 0
    with pytest.raises(AnalysisException):
        run("audit --ledger", tmp_path, "--sources", tmp_path / "nowhere")
    capsys.readouterr()
    assert run("runs --ledger", tmp_path) == 0
    assert "PATH_NOT_FOUND|    42K03" in capsys.readouterr().out


def test_matrix_is_built_from_separate_feed_tables(spark, tmp_path):
    spark.sql("SELECT 'ann' a, 'new' b, 3 c, 'mail' d").write.parquet(
        str(tmp_path / "open")
    )
    spark.sql(
        "SELECT 'Bob' d, 'New' c, 5000000000 b, 'mail' a"
    ).createOrReplaceTempView("waiting")
    assert run("build-matrix --store", tmp_path, tmp_path / "open", "waiting") == 0
    matrix = spark.read.parquet(str(tmp_path / "workload_matrix"))
    assert matrix.columns == ["aspect", "ANN", "BOB"] and rows_of(matrix) == [
        ("NEW", 3, 5 * 10**9)
    ]


def test_query_takes_arguments_and_writes_files(spark, team, tmp_path):
    output_path = tmp_path / "pool"
    command = "query pool_fast_track --set period=201908 --format csv"
    assert run(command, "--sources", team, "--output", output_path) == 0
    assert rows_of(spark.read.csv(str(output_path), header=True), "candidate_id") == [
        ("18",)
    ]
    with pytest.raises(SystemExit, match="takes period, not month"):
        run("query pool_fast_track --set month=1 --sources", team)


def test_summaries_are_upserted_to_one_row_per_key(spark, messy, tmp_path):
    assert run("upsert-summaries --sources", messy, "--store", tmp_path) == 0
    keys = rows_of(
        Store(spark, str(tmp_path)).read("current_summaries"), "period", "employee"
    )
    assert len(keys) == len(set(keys)) > 0


def test_matrix_is_refreshed_and_shown(messy, tmp_path, capsys):
    assert run("refresh-matrix workload --sources", messy, "--store", tmp_path) == 0
    assert run("show workload --store", tmp_path) == 0
    assert "ŁOŚ" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, table",
    [
        ("payment-pools", "payment_candidates"),
        ("pool-sizes", "pool_sizes"),
        ("fast-track-sample", "fast_track_sample"),
        ("medical-pool", "medical_candidates"),
        ("workload", "workload_cells"),
        ("runs", "runs"),
    ],
)
def test_stream_processes_available_data_and_stops(spark, messy, tmp_path, name, table):
    for source, rows in make_messy_tables().items():
        write_rows(tmp_path / source / "first.parquet", source, rows)
    store_path = str(tmp_path / "store")
    assert (
        run(
            f"stream {name}",
            "--inbox",
            tmp_path,
            "--sources",
            messy,
            "--store",
            store_path,
        )
        == 0
    )
    assert not Store(spark, store_path).read(table).isEmpty()


def test_list_shows_query_descriptions(capsys):
    assert run("list") == 0
    assert "The audited employees and their roles." in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", ["--month 201913", "--quota refusal=2", "--quota x=1/1"]
)
def test_invalid_arguments_are_rejected(tmp_path, option):
    with pytest.raises(SystemExit) as exc_info:
        run(f"audit {option} --ledger", tmp_path)
    assert exc_info.value.code == 2
