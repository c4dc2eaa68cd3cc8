"""Raking: weighting a sample to match two sets of population marginal totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import pin

_ITERATIONS_PER_CHECKPOINT = 5


def rake(
    cells_df: DataFrame,
    stratum_columns: Sequence[str],
    unit_columns: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Compute the row ``weight`` of each sampled cell by iterative proportional fitting.

    ``cells_df`` has one row per stratum and unit, with ``sampled`` and ``population`` row counts.
    Each iteration scales the weights to the stratum totals, then to the unit totals.

    A weight is the product of a stratum factor and a unit factor, and the unit factors are derived
    from the stratum factors. Only one value per stratum is therefore passed between iterations,
    while the cells stay partitioned by unit.
    """
    if iterations < 1:
        raise ValueError("raking needs at least one iteration")
    unit_window = Window.partitionBy(*unit_columns)
    cells_df = pin(
        cells_df.withColumn("unit_total", F.sum("population").over(unit_window))
    )
    totals_df = pin(
        cells_df.groupBy(*stratum_columns).agg(
            F.sum("population").alias("stratum_total")
        )
    )
    stratum_count = totals_df.count()
    sample_df = cells_df.filter("sampled > 0").repartition(*unit_columns)

    def join_strata(strata_df: DataFrame) -> DataFrame:
        return lookup(
            sample_df,
            broadcast_if_small(strata_df, stratum_count),
            stratum_columns,
            null_is_key=True,
        )

    sampled = col("sampled")
    stratum_factor = _scaling_factor(
        "stratum_total", F.sum(sampled * col("unit_factor"))
    )
    unit_factor = _scaling_factor(
        "unit_total", F.sum(sampled * col("stratum_factor")).over(unit_window)
    )
    fitted_df = join_strata(totals_df).withColumn("unit_factor", lit(1.0))
    for iteration in range(iterations):
        by_stratum = fitted_df.groupBy(*stratum_columns, "stratum_total")
        factors_df = by_stratum.agg(stratum_factor.alias("stratum_factor"))
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            factors_df = pin(factors_df)
        fitted_df = join_strata(factors_df).withColumn("unit_factor", unit_factor)
    weight = col("stratum_factor") * col("unit_factor")
    return fitted_df.select(
        *dict.fromkeys([*stratum_columns, *unit_columns]), weight.alias("weight")
    )


def _scaling_factor(target: str, weighted_sum: Column) -> Column:
    """Return ``target / weighted_sum``, or 0 for a zero sum, as all-zero weights can't be scaled."""
    return zeroifnull(try_divide(target, weighted_sum))
