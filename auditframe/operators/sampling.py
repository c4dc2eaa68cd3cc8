"""Round-robin stratified sampling: take one row from every stratum before a second from any.

Each row gets a pseudorandom sampling key (``ticket``), and each stratum a pseudorandom sort key
within its group (``seat``). Each round (``turn``) visits the strata in that order and takes the
remaining row with the lowest sampling key from each. All strata with rows left are therefore
equally likely to be selected regardless of size, as are all rows within a stratum.

Both keys are hashes of a seed and the row's key columns. The result is therefore independent of row
order and partitioning, and resampling a sample plus new rows equals sampling the full dataset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from auditframe.functions.lottery import nth_order_statistic, ticket
from auditframe.operators.grouping import find_oversized_groups, rank_within, top_n
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.operators.numbering import number_within
from auditframe.sources.scratch import pin

SAMPLING_KEY = "_ticket"
MAX_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class RoundRobin:
    """A random round-robin ordering of the rows in each group.

    Attributes:
        group: Columns that define a sampling group. Sorting is fastest with the
            highest-cardinality column first.
        stratum: The column to stratify by; null is treated as a separate stratum.
        key: Columns that uniquely identify a row within its group.
        seed: The random seed. Different seeds give independent orderings.
        weight: An optional column of positive weights. Rows with higher weights tend to come
            earlier, both within their stratum and within a round.
    """

    group: Sequence[str]
    stratum: str
    key: Sequence[str]
    seed: int = 0
    weight: str | None = None

    def sample(
        self, rows: DataFrame, n: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Sample up to ``n`` rows per group, adding 1-based ``turn`` and ``draw_no`` columns.

        If ``partition_by`` is a subset of the group columns, a later join on them needs no extra
        shuffle. One task then receives ``n`` rows per stratum of all groups sharing those values.
        """
        shortlist_df = self.shortlist(self.issue_tickets(rows), n).drop(SAMPLING_KEY)
        if partition_by:
            shortlist_df = shortlist_df.repartition(*partition_by)
        return top_n(shortlist_df, self.group, self._by_turn, n, name="draw_no")

    def issue_tickets(self, rows: DataFrame) -> DataFrame:
        """Assign a sampling key to each row."""
        return rows.withColumn(
            SAMPLING_KEY, self._weighted(ticket(self.seed, *self.group, *self.key))
        )

    def issue_tickets_to_copies(
        self, rows: DataFrame, copies: str, n: int
    ) -> DataFrame:
        """Explode each row into ``copies`` duplicates, each with its own sampling key.

        Only the ``n`` lowest keys could appear in a sample of ``n``, so only those are generated.
        """
        copy_numbers = sequence(lit(1), least(copies, lit(n)))
        exploded_df = rows.withColumn("_copy", explode(copy_numbers))
        sampling_key = nth_order_statistic(
            self.seed, col("_copy"), col(copies), *self.group, *self.key
        )
        return exploded_df.withColumn(SAMPLING_KEY, self._weighted(sampling_key)).drop(
            "_copy"
        )

    def renew_tickets(self, rows: DataFrame, is_drawn: Column) -> DataFrame:
        """Rebase the sampling keys of unselected rows so that a second draw is unbiased.

        Rows left in a sampled stratum have higher keys than rows in unsampled strata. Subtracting
        the stratum's highest selected key removes that bias and preserves their order, so a
        shortlist built for the first draw is still exact for the second.
        """
        sampling_key = col(SAMPLING_KEY)
        max_drawn_key = F.max(when(is_drawn, sampling_key).otherwise(0.0)).over(
            Window.partitionBy(*self._cell)
        )
        return rows.withColumn(
            SAMPLING_KEY,
            when(is_drawn, sampling_key).otherwise(sampling_key - max_drawn_key),
        )

    def shortlist(self, keyed_df: DataFrame, n: int) -> DataFrame:
        """Keep the first ``n`` rows per stratum by sampling key, adding their rank as ``turn``.

        Each input partition is trimmed before the shuffle, so no task receives a whole group.
        """
        return top_n(keyed_df, self._cell, self._by_ticket, n, name="turn")

    def number_draws(self, shortlist_df: DataFrame) -> DataFrame:
        """Add ``draw_no``, the rank of each shortlisted row within its group."""
        return shortlist_df.withColumn(
            "draw_no", rank_within(self.group, self._by_turn)
        )

    def chances(self, strata_df: DataFrame, size: str, quota: str, n: int) -> DataFrame:
        """Add the inclusion ``probability`` of a row in each stratum.

        ``strata_df`` has one row per group and stratum, with its ``size`` and the group's
        ``quota``, which is at most ``n``. Each round splits the remaining quota equally among the
        strata that still have rows, with at most one draw per stratum.
        """
        group_window = Window.partitionBy(*self.group)
        stratum_size = col(size)
        expected_draws = lit(0.0)
        for turn in range(1, n + 1):
            remaining = col(quota) - F.sum(least(stratum_size, lit(turn - 1))).over(
                group_window
            )
            share = try_divide(
                greatest(remaining, lit(0)),
                count_if(stratum_size >= turn).over(group_window),
            )
            expected_draws += when(
                stratum_size >= turn, least(share, lit(1.0))
            ).otherwise(0.0)
        return strata_df.withColumn("probability", expected_draws / stratum_size)

    def turns(self, rows: DataFrame) -> DataFrame:
        """Add only the bigint ``turn`` column to all rows, using a single distributed sort."""
        keyed_df = self.issue_tickets(rows)
        return number_within(keyed_df, self._cell, self._by_ticket, "turn").drop(
            SAMPLING_KEY
        )

    def queue(
        self,
        rows: DataFrame,
        max_rows_per_task: int = MAX_ROWS_PER_TASK,
        distinct: bool = False,
    ) -> DataFrame:
        """Rank all rows in sampling order, adding 1-based bigint ``turn`` and ``queue_no`` columns.

        The first rows of each group are those :meth:`sample` selects. Most groups are ranked with
        window functions after one shuffle; those over ``max_rows_per_task`` use distributed sorts.
        With ``distinct``, identical rows are deduplicated, which costs an extra shuffle only for
        the large groups. Duplicates count towards group size, so they cannot overload a task.
        """
        rows = pin(rows)
        min_tasks = rows.count() // max(max_rows_per_task, 1) + 1
        large_keys_df = pin(self._large_groups(rows, max_rows_per_task, min_tasks))
        large_group_count = large_keys_df.count()
        if not large_group_count:
            return self._queue_small_groups(rows, min_tasks, distinct).drop(
                SAMPLING_KEY
            )

        large_keys_df = broadcast_if_small(large_keys_df, large_group_count)
        small_groups_df = lookup(
            rows, large_keys_df, self.group, "left_anti", null_is_key=True
        )
        large_groups_df = lookup(
            rows, large_keys_df, self.group, "left_semi", null_is_key=True
        )
        ranked_df = self._queue_small_groups(small_groups_df, min_tasks, distinct)
        return ranked_df.union(
            self._queue_large_groups(large_groups_df, distinct)
        ).drop(SAMPLING_KEY)

    def _large_groups(self, rows: DataFrame, cap: int, min_tasks: int) -> DataFrame:
        """Find groups with more than ``cap`` rows, given fewer than ``min_tasks * cap`` in total.

        Groups are hashed into buckets that are a quarter full on average. Only groups in oversized
        buckets are counted individually, which avoids shuffling the keys of all other groups.
        """
        bucketed_df = rows.withColumn(
            "_bucket", pmod(xxhash64(*self.group), 4 * min_tasks)
        )
        large_buckets_df = broadcast_if_small(
            find_oversized_groups(bucketed_df, ["_bucket"], cap), min_tasks
        )
        return find_oversized_groups(
            lookup(bucketed_df, large_buckets_df, "_bucket", "left_semi"),
            self.group,
            cap,
        )

    def _queue_small_groups(
        self, rows: DataFrame, min_tasks: int, distinct: bool
    ) -> DataFrame:
        # Sampling keys don't compress, so add them after the shuffle. Size partitions by row count:
        # the rest compresses so well that coalescing by bytes would leave too many rows to sort.
        spark = rows.sparkSession
        num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
        partitioned_df = rows.repartition(
            min(num_tasks, spark._jconf.numShufflePartitions()), *self.group
        )
        keyed_df = self.issue_tickets(partitioned_df)
        if distinct:
            ranked_df = self._turns_without_copies(keyed_df)
        else:
            ranked_df = keyed_df.withColumn(
                "turn", rank_within(self._cell, self._by_ticket)
            )
        ranks = {
            "turn": col("turn"),
            "queue_no": rank_within(self.group, self._by_turn),
        }
        return ranked_df.withColumns(
            {name: rank.cast("bigint") for name, rank in ranks.items()}
        )

    def _turns_without_copies(self, keyed_df: DataFrame) -> DataFrame:
        """Add ``turn`` and deduplicate, ordering by all columns so only exact duplicates tie."""
        other_columns = [
            name
            for name in keyed_df.columns
            if name not in self._cell + self._by_ticket
        ]
        window = Window.partitionBy(*self._cell).orderBy(
            *self._by_ticket, *other_columns
        )
        is_first = row_number().over(window) == F.rank().over(window)
        ranked_df = keyed_df.withColumns(
            {"turn": dense_rank().over(window), "_first": is_first}
        )
        return ranked_df.filter("_first").drop("_first")

    def _queue_large_groups(self, rows: DataFrame, distinct: bool) -> DataFrame:
        keyed_df = self.issue_tickets(rows.distinct() if distinct else rows)
        ranked_df = number_within(keyed_df, self._cell, self._by_ticket, "turn")
        stratum_keyed_df = ranked_df.withColumn("_seat", self._seat)
        order_by = ["turn", "_seat", self.stratum]
        return number_within(stratum_keyed_df, self.group, order_by, "queue_no").drop(
            "_seat"
        )

    @property
    def _cell(self) -> list[str]:
        return [*self.group, self.stratum]

    @property
    def _by_ticket(self) -> list[str]:
        return [SAMPLING_KEY, *self.key]

    @property
    def _by_turn(self) -> list[Column | str]:
        return ["turn", self._seat, self.stratum]

    @cached_property
    def _seat(self) -> Column:
        return self._weighted(ticket(self.seed, lit("seat"), *self._cell))

    def _weighted(self, value: Column) -> Column:
        return value / col(self.weight) if self.weight else value
