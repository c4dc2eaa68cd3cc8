"""Streaming jobs that maintain candidate pools, pool sizes and a running sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from auditframe.audit.pools import get_payment_cases, get_refusal_cases
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_columns
from auditframe.operators.grouping import count_by_label
from auditframe.plans.draw import EMPLOYEE_MONTH, draw_order
from auditframe.plans.policy import REGULAR_POOLS, STANDARD, Policy
from auditframe.sources.loads import append_new, merge
from auditframe.sources.schemas import BIGINT, INT, MONEY, TEXT, schema
from auditframe.sources.scratch import pin
from auditframe.sources.store import TableSpec, Store
from auditframe.streaming.runner import start_foreach_batch

_EMPLOYEE_MONTH_FIELDS = {"period": INT, "employee": TEXT}

PAYMENT_CANDIDATES = TableSpec(
    "payment_candidates",
    schema(
        pool=TEXT,
        payment_id=BIGINT,
        **_EMPLOYEE_MONTH_FIELDS,
        claim_type=TEXT,
        requested_amount=MONEY,
    ),
    "period",
)
COUNTED_CANDIDATES = TableSpec(
    "counted_candidates",
    schema(pool=TEXT, candidate_id=BIGINT, **_EMPLOYEE_MONTH_FIELDS, batch=BIGINT),
    "period",
)
POOL_SIZES = TableSpec(
    "pool_sizes",
    schema(
        **_EMPLOYEE_MONTH_FIELDS,
        audit_role=TEXT,
        **dict.fromkeys(REGULAR_POOLS, BIGINT),
        batch=BIGINT,
    ),
    "period",
)
FAST_TRACK_SAMPLE = TableSpec(
    "fast_track_sample",
    schema(
        **_EMPLOYEE_MONTH_FIELDS,
        draw_no=INT,
        turn=INT,
        claim_type=TEXT,
        payment_id=BIGINT,
    ),
    "period",
)


def route_payments(
    payments: DataFrame,
    store: Store,
    policy: Policy = STANDARD,
    every: str | None = None,
) -> StreamingQuery:
    """Append each payment to every pool it qualifies for, deduplicating by payment ID and pool."""
    candidates = get_payment_cases(payments, payout_limit=policy.payout_limit).select(
        "pool",
        "payment_id",
        to_period("case_date").alias("period"),
        "employee",
        *normalize_columns("claim_type"),
        "requested_amount",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new(store.table(PAYMENT_CANDIDATES), batch_df, ["payment_id", "pool"])

    return start_foreach_batch(
        candidates, store, PAYMENT_CANDIDATES.name, process_batch, every
    )


def count_pools(
    payments: DataFrame,
    dashboard: DataFrame,
    roster: DataFrame,
    store: Store,
    policy: Policy = STANDARD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly counts of payment and refusal candidates for each roster employee.

    The ``batch`` column records the batch in which a candidate was first seen and the last batch
    applied to a count, so duplicate rows and replayed batches are not double-counted.
    """
    roster = pin(roster)
    columns = [
        "pool",
        "candidate_id",
        to_period("case_date").alias("period"),
        "employee",
    ]
    candidates = get_payment_cases(payments, payout_limit=policy.payout_limit).select(
        *columns
    )
    candidates = candidates.union(get_refusal_cases(dashboard).select(*columns))
    counted_table = store.table(COUNTED_CANDIDATES)
    sizes_table = store.table(POOL_SIZES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(df: DataFrame) -> DataFrame:
            is_stored = isnotnull("batch")
            is_batch_applied = F.max("batch") == batch_id
            totals = (
                when(is_batch_applied, F.sum(when(is_stored, col(pool)))).otherwise(
                    F.sum(pool)
                )
                for pool in REGULAR_POOLS
            )
            merged = df.groupBy(*EMPLOYEE_MONTH, "audit_role").agg(
                *totals, lit(batch_id)
            )
            return merged.toDF(*sizes_table.schema.names)

        with_batch_id = batch_df.withColumn("batch", lit(batch_id))
        affected_periods = append_new(
            counted_table, with_batch_id, ["candidate_id", "pool"]
        )
        new_candidates = counted_table.read(affected_periods).filter(
            col("batch") == batch_id
        )
        counts = new_candidates.groupBy(*EMPLOYEE_MONTH).agg(
            *count_by_label("pool", REGULAR_POOLS)
        )
        merge(
            sizes_table, counts.join(roster, "employee"), merge_counts, affected_periods
        )

    return start_foreach_batch(candidates, store, POOL_SIZES.name, process_batch, every)


def sample_fast_track(
    payments: DataFrame,
    roster: DataFrame,
    store: Store,
    n: int = 2,
    policy: Policy = STANDARD,
    seed: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a sample of ``n`` fast-track payments per roster employee and month.

    An evicted payment can never re-enter the sample, so no other state is needed. At month end,
    the sample holds the same payments that a batch audit selects with the same seed.
    """
    roster = pin(roster)
    candidates = get_payment_cases(
        payments, None, policy.payout_limit, ["fast_track"]
    ).select(
        to_period("case_date").alias("period"),
        "employee",
        *normalize_columns("claim_type"),
        "payment_id",
    )
    sampling_columns = {
        "stage": lit("fast_track"),
        "pool": lit("fast_track"),
        "stratum": col("claim_type"),
        "candidate_id": col("payment_id"),
    }

    def resample(df: DataFrame) -> DataFrame:
        deduplicated = (
            df.select(*candidates.columns).distinct().withColumns(sampling_columns)
        )
        sampled = draw_order(seed).sample(deduplicated, n)
        return sampled.join(roster, "employee").select(*FAST_TRACK_SAMPLE.schema.names)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge(store.table(FAST_TRACK_SAMPLE), batch_df, resample)

    return start_foreach_batch(
        candidates, store, FAST_TRACK_SAMPLE.name, process_batch, every
    )
