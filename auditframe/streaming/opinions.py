"""Build the medical pool by joining opinions and dashboard rows that may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from auditframe.audit.pools import is_independent_author, filter_opinions_by_period
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.grouping import count_by_group
from auditframe.operators.joins import broadcast_if_small
from auditframe.operators.stacking import union_all
from auditframe.plans.policy import STANDARD, Policy
from auditframe.sources.loads import append_new, list_affected_partitions
from auditframe.sources.schemas import BIGINT, INT, TEXT, schema
from auditframe.sources.scratch import pin
from auditframe.sources.store import TableSpec, Store
from auditframe.streaming.runner import Blocks, start_foreach_batch

_OPINION_FIELDS = {
    "opinion_id": BIGINT,
    "component_id": BIGINT,
    "period": INT,
    "employee": TEXT,
}
_CLAIM_FIELDS = {"claim_no": TEXT, "claim_type": TEXT}

MEDICAL_CANDIDATES = TableSpec(
    "medical_candidates", schema(**_OPINION_FIELDS, **_CLAIM_FIELDS, block=INT), "block"
)
WAITING_OPINIONS = TableSpec(
    "waiting_opinions", schema(**_OPINION_FIELDS, block=INT), "block"
)
DASHBOARD_COMPONENTS = TableSpec(
    "shown_components", schema(component_id=BIGINT, **_CLAIM_FIELDS, block=INT), "block"
)
REGISTRARS = TableSpec(
    "registrars",
    schema(component_id=BIGINT, registration_user_code=TEXT, block=INT),
    "block",
)


def match_opinions(
    opinions: DataFrame,
    dashboard: DataFrame,
    components: DataFrame | None,
    store: Store,
    policy: Policy = STANDARD,
    every: str | None = None,
    blocks: Blocks = Blocks(bits=14),
) -> StreamingQuery:
    """Append each independent opinion to the pool once its component is on the dashboard.

    ``components`` holds the traceable components and is saved at query start; pass ``None`` to
    reuse the previous snapshot. All four tables are partitioned by component block, and each batch
    reads only the affected blocks, once. Unlike a stream-stream join, this buffers an opinion only
    until it is matched, and a component with many opinions is split like any other skewed join
    key.
    """
    blocks.settle(store, MEDICAL_CANDIDATES.name)
    block_col = blocks.of("component_id").alias("block")
    registrars_table, dashboard_table, waiting_table, pool_table = map(
        store.table,
        (REGISTRARS, DASHBOARD_COMPONENTS, WAITING_OPINIONS, MEDICAL_CANDIDATES),
    )
    if components is not None:
        registrars_table.overwrite(
            components.select("*", block_col).hint("rebalance", "block")
        )

    opinion_events = filter_opinions_by_period(
        opinions, favourable_only=policy.favourable_opinions_only
    ).select(
        "opinion_id",
        "component_id",
        "opinion_user_code",
        to_period("medical_opinion_date").alias("period"),
        normalize_text("opinion_user_code").alias("employee"),
    )
    dashboard_events = dashboard.select(
        "component_id", *normalize_columns(*_CLAIM_FIELDS)
    )
    events = opinion_events.unionByName(dashboard_events, allowMissingColumns=True)
    is_opinion = isnotnull("opinion_id")

    def sync_dashboard(
        batch_df: DataFrame,
        row_count: int,
        affected_blocks: set[int],
        dashboard_blocks: set[int],
    ) -> DataFrame:
        """Append new dashboard rows and return all dashboard rows for the batch's components."""
        component_ids = broadcast_if_small(batch_df.select("component_id"), row_count)
        existing = dashboard_table.read(affected_blocks).join(
            component_ids, "component_id", "left_semi"
        )
        if dashboard_table.partitions() & affected_blocks:
            existing = pin(existing)
        new_rows = batch_df.filter(~is_opinion).to(dashboard_table.schema)
        dfs = [existing]
        existing_lookup = broadcast_if_small(existing, row_count)
        append_new(
            dashboard_table,
            new_rows,
            ["component_id"],
            existing_lookup,
            dfs.append,
            partitions=dashboard_blocks,
        )
        return union_all(dfs).drop("block").withColumn("shown", lit(True))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Find the blocks affected by opinions and by dashboard rows in a single pass.
        block_counts = count_by_group(
            batch_df, ["block", is_opinion.alias("of_opinions")]
        ).collect()
        opinion_blocks = {row.block for row in block_counts if row.of_opinions}
        dashboard_blocks = {row.block for row in block_counts if not row.of_opinions}
        row_count = sum(row.rows for row in block_counts)
        affected_blocks = opinion_blocks | dashboard_blocks

        with_registrar = batch_df.filter(is_opinion).join(
            registrars_table.read(opinion_blocks).drop("block"), "component_id"
        )
        independent_opinions = with_registrar.filter(is_independent_author()).to(
            waiting_table.schema
        )
        pending = (
            waiting_table.read(affected_blocks)
            .withColumn("waited", lit(True))
            .union(independent_opinions.withColumn("waited", lit(False)))
        )

        # A buffered opinion can only match a dashboard row from the current batch.
        joined = pin(
            pending.join(
                sync_dashboard(batch_df, row_count, affected_blocks, dashboard_blocks),
                "component_id",
                "left",
            )
        )
        append_new(
            pool_table, joined.filter("shown").drop("shown", "waited"), ["opinion_id"]
        )

        # Remove buffered opinions only after writing them to the pool, so a failure loses no data.
        if waiting_table.partitions() & dashboard_blocks:
            waiting_table.clear(
                list_affected_partitions(
                    waiting_table, _find_fully_matched_blocks(joined)
                )
            )
        unmatched = joined.filter("shown IS NULL").to(waiting_table.schema).distinct()
        waiting_table.overwrite_partitions(unmatched.hint("rebalance", "block"))

    events = events.dropna(subset=["component_id"]).select("*", block_col)
    return start_foreach_batch(
        events, store, MEDICAL_CANDIDATES.name, process_batch, every
    )


def _find_fully_matched_blocks(joined: DataFrame) -> DataFrame:
    """Return the blocks that had buffered opinions and now have no unmatched opinions."""
    is_fully_matched = bool_or("waited") & bool_and(isnotnull("shown"))
    return (
        joined.groupBy("block").agg(is_fully_matched.alias("emptied")).filter("emptied")
    )
