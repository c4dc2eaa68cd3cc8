"""Sample size allocation across strata to minimize the variance of an estimated total."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from auditframe.functions.values import literal_array
from auditframe.operators.scan import running_sum, with_running_aggregates
from auditframe.sources.scratch import pin

# Candidate thresholds per pass and number of passes; together they give about nine-digit precision.
_PRICES, _PASSES = 128, 5


def allocate(
    strata: DataFrame, key: Sequence[str], size_col: str, weight: Column, budget: int
) -> DataFrame:
    """Allocate 1 to ``size_col`` ``draws`` per stratum, minimizing the sum of weight / draws.

    With a weight of size squared times variance, this is integer Neyman allocation. A stratum's
    marginal gain decreases with each draw (Wright, 2012), so the optimum includes every draw whose
    gain exceeds a threshold (the shadow price). The threshold is found by a grid search that sums
    the allocations at each candidate, so it scales to any number of strata. Ties are broken in
    ``key`` order.
    """
    weighted = pin(strata.withColumn("_weight", weight.cast("double")))
    weight, stratum_size = col("_weight"), col(size_col)
    last_gain = when(weight > 0, weight / stratum_size / stratum_size)
    stats = weighted.agg(
        count("*"), F.sum(size_col), F.min(last_gain), F.max(weight)
    ).first()
    stratum_count, capacity, min_gain, max_weight = stats
    if not stratum_count <= budget <= (capacity or 0):
        raise ValueError(
            f"the budget must lie between {stratum_count} and {capacity or 0}"
        )

    def count_draws(threshold: Column) -> Column:
        uncapped_draws = floor((1 + sqrt(1 + try_divide(4 * weight, threshold))) / 2)
        return least(uncapped_draws, stratum_size)

    # Total draws are <= budget at `upper` and >= budget at `lower`. Threshold 0 selects everything.
    lower, upper = 0.0, max_weight or 1.0
    for _ in range(_PASSES):
        candidates = set(
            np.geomspace(
                lower or min(min_gain or upper, upper), upper, _PRICES
            ).tolist()
        )
        exploded = weighted.withColumn(
            "_price", explode(literal_array(candidates, "double"))
        )
        draw_totals = (
            exploded.groupBy("_price").agg(F.sum(count_draws(col("_price")))).collect()
        )
        lower = max(
            (threshold for threshold, draws in draw_totals if draws >= budget),
            default=lower,
        )
        upper = min(
            (threshold for threshold, draws in draw_totals if draws <= budget),
            default=upper,
        )
        if upper <= lower:
            break

    base_draws = count_draws(lit(upper))
    tied_draws = count_draws(lit(lower)) - count_draws(lit(upper))
    remaining_budget = budget - (weighted.agg(F.sum(base_draws)).first()[0] or 0)
    with_offsets = with_running_aggregates(
        weighted.withColumn("_all", lit(0)),
        ["_all"],
        key,
        {"_ahead": running_sum(tied_draws)},
    )
    extra_draws = greatest(least(tied_draws, remaining_budget - col("_ahead")), lit(0))
    return with_offsets.withColumn("draws", base_draws + extra_draws).drop(
        "_weight", "_all", "_ahead"
    )
