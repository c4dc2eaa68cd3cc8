"""Test that each streaming job matches its batch job across micro-batches and restarts."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from auditframe import Sources, Store
from auditframe.audit import queries
from auditframe.audit.pools import get_traceable_components
from auditframe.audit.roster import build_audit_roster
from auditframe.joblog.queries import run_history
from auditframe.sources.store import Table
from auditframe.sources.tables import read_stream
from auditframe.specs import sql_of
from auditframe.streaming import monitors, opinions, pools
from auditframe.streaming.runner import Blocks, start_foreach_batch
from auditframe.workload.feeds import consolidate
from auditframe.workload.matrix import build_matrix, unpivot_matrix
from tests.support import assert_matches_sql, rows_of, write_rows
from tests.worlds import component, make_messy_tables, opinion, payment


class LandingZone:
    """A file stream source with one directory per table and one Parquet file per batch."""

    def __init__(self, spark, path: Path):
        self.spark = spark
        self.path = path
        self.numbers = count()

    def deliver(self, table: str, rows):
        write_rows(self.path / table / f"{next(self.numbers)}.parquet", table, rows)
        return read_stream(self.spark, str(self.path / table), table, files_per_batch=1)

    def play(self, start_query, *tables: str) -> None:
        """Process a third of the rows, then restart with the rest and a replay of that third."""
        data = make_messy_tables()
        start_query(
            *(self.deliver(name, data[name][::3]) for name in tables)
        ).awaitTermination()
        for name in tables:
            self.deliver(name, data[name][2::3] + data[name][1::3])
        start_query(
            *(self.deliver(name, data[name][::3]) for name in tables)
        ).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def store(spark) -> Store:
    return Store(spark)


def test_payments_are_routed_to_each_pool_once(spark, messy, inbox, store):
    inbox.play(lambda stream: pools.route_payments(stream, store), "payments")
    candidates_df = queries.candidate_pools(spark, messy)
    batch_df = candidates_df.filter("pool NOT IN ('refusal', 'medical_opinion')")
    streamed_df = store.read(pools.PAYMENT_CANDIDATES).drop("requested_amount")
    assert rows_of(streamed_df) == rows_of(batch_df.drop("claim_no", "copies"))


def test_pool_sizes_count_each_candidate_once(spark, messy, inbox, store):
    roster_df = build_audit_roster(Sources(spark, messy))
    inbox.play(
        lambda *streams: pools.count_pools(*streams, roster_df, store),
        "payments",
        "dashboard",
    )
    expected_sql = f"""
        SELECT period, employee, audit_role,
               count(*) FILTER (pool = 'fast_track') AS fast_track,
               count(*) FILTER (pool = 'refusal') AS refusal,
               count(*) FILTER (pool = 'second_approval') AS second_approval,
               count(*) FILTER (pool = 'approval') AS approval
        FROM ({sql_of(queries.candidate_pools)})
        JOIN ({sql_of(queries.audit_roster)}) USING (employee)
        WHERE pool <> 'medical_opinion'
        GROUP BY ALL
    """
    assert_matches_sql(store.read(pools.POOL_SIZES).drop("batch"), expected_sql, messy)


def test_streaming_sample_matches_batch_sample_with_same_seed(
    spark, messy, inbox, store
):
    roster_df = build_audit_roster(Sources(spark, messy))
    inbox.play(
        lambda stream: pools.sample_fast_track(stream, roster_df, store, seed=4),
        "payments",
    )
    batch_df = queries.quota_sample(spark, messy, seed=4).filter("stage = 'fast_track'")
    streamed_df = store.read(pools.FAST_TRACK_SAMPLE)
    assert rows_of(streamed_df) == rows_of(batch_df.drop("audit_role", "stage"))


def test_streaming_medical_pool_matches_batch_pool(spark, messy, inbox, store):
    components_df = get_traceable_components(Sources(spark, messy))
    tables = ("medical_decisions", "dashboard")
    inbox.play(
        lambda *streams: opinions.match_opinions(*streams, components_df, store),
        *tables,
    )
    batch_df = queries.candidate_pools(spark, messy).filter("pool = 'medical_opinion'")
    cols = ("period", "employee", "claim_type", "claim_no")
    streamed_df = store.read(opinions.MEDICAL_CANDIDATES)
    assert rows_of(streamed_df, "opinion_id", *cols) == rows_of(
        batch_df, "candidate_id", *cols
    )


def test_opinion_is_pending_until_its_component_arrives(spark, team, inbox, store):
    components_df = get_traceable_components(Sources(spark, team))

    def run_batch(new_opinions, new_components):
        streams = (
            inbox.deliver("medical_decisions", new_opinions),
            inbox.deliver("dashboard", new_components),
        )
        opinions.match_opinions(*streams, components_df, store).awaitTermination()
        tables = (opinions.WAITING_OPINIONS, opinions.MEDICAL_CANDIDATES)
        return [rows_of(store.read(table), "opinion_id") for table in tables]

    assert run_batch([opinion(1, 7, "M1")], [component(8, "E1")]) == [[(1,)], []]
    assert run_batch([opinion(2, 8, "M1")], [component(7, "E1")] * 2) == [
        [],
        [(1,), (2,)],
    ]


@pytest.fixture
def match(spark, inbox, store):
    """Provide a function that processes one batch and returns the pending opinion IDs.

    Each component is stored in its own block partition.
    """
    components_df = spark.range(10).selectExpr(
        "id component_id", "'E1' registration_user_code"
    )
    first_run_components = iter([components_df])

    def run_batch(new_opinions=(), new_components=()) -> list[int]:
        streams = (
            inbox.deliver("medical_decisions", new_opinions),
            inbox.deliver("dashboard", new_components),
        )
        partitioner = Blocks(bits=0)
        lookup_df = next(first_run_components, None)
        opinions.match_opinions(
            *streams, lookup_df, store, blocks=partitioner
        ).awaitTermination()
        return [
            n for (n,) in rows_of(store.read(opinions.WAITING_OPINIONS), "opinion_id")
        ]

    return run_batch


def test_medical_batch_collects_one_input_summary_and_two_match_summaries(
    spark, match, monkeypatch
):
    match([opinion(1, 1, "M1"), opinion(2, 2, "M1")], [component(3, "E1")])
    dataframe_cls = type(spark.range(0))
    summaries = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        summaries.extend(name for name in df.columns if name == "block")
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    assert match([opinion(3, 3, "M1")], [component(1, "E1")]) == [2]
    assert len(summaries) == 3


def test_opinions_are_stored_once_despite_nulls_duplicates_and_one_sided_batches(
    store, match
):
    with_nulls = [
        opinion(4, None, "M1"),
        opinion(5, 1, None),
        opinion(6, 1, "M1", day=None),
    ]
    excluded = [opinion(7, 1, "e1 "), opinion(8, 99, "M1")]
    early = [opinion(1, 1, "M1"), opinion(2, 2, "M1")]
    assert match(early * 2 + with_nulls + excluded) == [1, 2]
    assert match() == [1, 2]
    assert match(
        early, [component(1, "E1", claim_type=None)] * 2 + [component(None, "E1")]
    ) == [2]
    assert match([], [component(1, "E1", claim_type="B"), component(2, "E1")]) == []
    assert match(early + [opinion(3, 1, "M1")] * 2) == []
    candidates = rows_of(
        store.read(opinions.MEDICAL_CANDIDATES), "opinion_id", "claim_type"
    )
    assert candidates == [(1, None), (2, "A"), (3, None)]
    assert rows_of(store.read(opinions.DASHBOARD_COMPONENTS), "component_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("step", ["append", "clear", "overwrite_partitions"])
def test_medical_batch_retry_is_idempotent_after_partial_failure(
    store, match, monkeypatch, step
):
    original_write = getattr(Table, step)

    def write_then_fail(table, data):
        original_write(table, data)
        raise OSError("connection lost")

    match([opinion(1, 1, "M1")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, step, write_then_fail)
        match([opinion(2, 1, "M1"), opinion(3, 2, "M1")], [component(1, "E1")])
    assert match() == [3]
    assert rows_of(store.read(opinions.MEDICAL_CANDIDATES), "opinion_id") == [
        (1,),
        (2,),
    ]


def test_streaming_workload_cells_match_batch_matrix(spark, messy, inbox, store):
    inbox.play(lambda stream: monitors.track_workload(stream, store), "workload_feeds")
    matrix_df = build_matrix(consolidate(Sources(spark, messy)["workload_feeds"]))
    cells_df = store.read(monitors.WORKLOAD_CELLS).filter("volume IS NOT NULL")
    assert rows_of(cells_df.drop("last_loaded_at", "block")) == rows_of(
        unpivot_matrix(matrix_df)
    )


def test_streaming_runs_match_batch_run_history(spark, messy, inbox, store):
    inbox.play(lambda stream: monitors.track_runs(stream, store), "run_events")
    streamed_df = store.read(monitors.RUNS).drop("block")
    assert rows_of(streamed_df) == rows_of(
        run_history(spark, messy), *streamed_df.columns
    )


@pytest.mark.parametrize("step, blocks", [(2**6, Blocks()), (2**53, Blocks(bits=59))])
def test_new_runs_do_not_rewrite_older_partitions(inbox, store, step, blocks):
    def run_batch(offset: int, partitioner: Blocks) -> set[str]:
        start_event = {"event_kind": "start", "event_at": datetime(2019, 9, 1)}
        events = [
            {"run_id": n * step, **start_event} for n in range(offset, offset + 500)
        ]
        stream = inbox.deliver("run_events", events)
        monitors.track_runs(stream, store, blocks=partitioner).awaitTermination()
        return set(store.read(monitors.RUNS).inputFiles())

    files_before = run_batch(-500, blocks)
    files_after = run_batch(0, blocks)
    assert files_before < files_after and 4 <= len(files_before) <= 12
    assert store.read(monitors.RUNS).count() == 1000
    with pytest.raises(ValueError, match="is stored in"):
        run_batch(500, Blocks(bits=1))


def test_small_batch_reads_only_matching_component_partition(
    spark, inbox, store, monkeypatch
):
    components_df = spark.range(100_000).selectExpr(
        "id component_id", "'E1' registration_user_code"
    )
    original_read, partitions_read = Table.read, set()

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        partitions_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    opinions_df = inbox.deliver("medical_decisions", [opinion(1, 99_000, "M1")])
    dashboard_df = inbox.deliver("dashboard", [component(99_000, "E1")])
    opinions.match_opinions(
        opinions_df, dashboard_df, components_df, store
    ).awaitTermination()
    assert rows_of(store.read(opinions.MEDICAL_CANDIDATES), "opinion_id") == [(1,)]
    assert (
        partitions_read == {"block=6"}
        and len(store.table(opinions.REGISTRARS).partitions()) == 7
    )


def test_each_batch_is_scanned_once(inbox, store):
    query = pools.route_payments(
        inbox.deliver("payments", [payment(1, "E1")] * 3), store
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


@pytest.mark.parametrize("counts_first", [False, True])
def test_batch_failing_before_or_after_final_write_is_counted_once(
    spark, team, inbox, store, monkeypatch, counts_first
):
    roster_df = build_audit_roster(Sources(spark, team))
    original_write = Table.overwrite_partitions
    streams = inbox.deliver("payments", [payment(1, "E1")]), inbox.deliver(
        "dashboard", []
    )
    pools.count_pools(*streams, roster_df, store).awaitTermination()

    def failing_write(table, df):
        if counts_first:
            original_write(table, df)
        raise OSError("connection lost")

    inbox.deliver("payments", [payment(2, "E1")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite_partitions", failing_write)
        pools.count_pools(*streams, roster_df, store).awaitTermination()
    assert rows_of(store.read(pools.POOL_SIZES), "fast_track") == [(1 + counts_first,)]
    pools.count_pools(*streams, roster_df, store).awaitTermination()
    assert rows_of(store.read(pools.POOL_SIZES), "fast_track") == [(2,)]


def test_batches_run_with_adaptive_execution(inbox, store):
    aqe_settings = []

    def record_aqe(batch_df, _batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    query = start_foreach_batch(
        inbox.deliver("claims", [{"claim_id": 1}]),
        store,
        "probe",
        record_aqe,
        "1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert aqe_settings == ["true"]
