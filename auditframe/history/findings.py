"""Audit findings: per-employee scorecards and monthly population estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.joins import lookup

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def with_verdicts(cases: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings on ``id`` to add ``is_mishandled``, which is null for undecided cases."""
    verdict = normalize_text("verdict")
    decided = findings.filter(verdict.isin("CORRECT", "MISHANDLED"))
    outcomes = decided.select("id", (verdict == "MISHANDLED").alias("is_mishandled"))
    return cases.join(outcomes, "id", "left")


def build_scorecard(history: DataFrame, findings: DataFrame) -> DataFrame:
    """Compare each employee's mishandled count with the expected count for their case mix.

    The baseline is the mishandling rate of all reviewed cases in the same pool and claim type.
    Add-one smoothing keeps ``relative_rate`` near 1 when there are few reviews.
    """
    stratum_keys = ["category", "claim_type"]
    cases = with_verdicts(
        history.select("id", *normalize_columns("employee", *stratum_keys)), findings
    )
    counts = cases.groupBy("employee", *stratum_keys).agg(*_review_count_aggs())
    baseline_rate = try_divide(F.sum("mishandled"), F.sum("reviewed")).alias(
        "usual_rate"
    )
    expected = zeroifnull(F.sum(col("reviewed") * col("usual_rate")))
    return (
        lookup(
            counts,
            counts.groupBy(*stratum_keys).agg(baseline_rate),
            stratum_keys,
            null_is_key=True,
        )
        .groupBy("employee")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sampled", "reviewed", "mishandled")
            ),
            expected.alias("expected_mishandled"),
        )
        .selectExpr(
            "*", "(mishandled + 1) / (expected_mishandled + 1) AS relative_rate"
        )
    )


def estimate_mishandling_rates(
    weighted_cases: DataFrame, findings: DataFrame
) -> DataFrame:
    """Estimate the rate and count of mishandled cases per period, with 95% margins of error.

    ``weighted_cases`` holds each stored case's sampling ``weight``. The ratio estimator's squared
    residuals are derived from the squared weights of mishandled and correct cases, so a single
    pass is enough.
    """
    weight = col("weight")
    is_mishandled = col("is_mishandled")
    rate = col("finding_rate")
    sum_inputs = {
        "population": weight,
        "reviewed_weight": when(isnotnull(is_mishandled), weight),
        "bad_weight": when(is_mishandled, weight),
        "bad_squares": when(is_mishandled, weight**2),
        "good_squares": when(~is_mishandled, weight**2),
    }
    totals = [
        zeroifnull(F.sum(value)).alias(name) for name, value in sum_inputs.items()
    ]
    squared_residuals = (
        col("bad_squares") * (1 - rate) ** 2 + col("good_squares") * rate**2
    )
    total_std_error = sqrt(
        squared_residuals * try_divide("reviewed", col("reviewed") - 1)
    )
    return (
        with_verdicts(weighted_cases, findings)
        .groupBy("period")
        .agg(*_review_count_aggs(), *totals)
        .withColumn("finding_rate", try_divide("bad_weight", "reviewed_weight"))
        .withColumn(
            "rate_margin", try_divide(_Z_95 * total_std_error, "reviewed_weight")
        )
        .withColumn("estimated_mishandled", col("population") * rate)
        .withColumn("mishandled_margin", col("population") * col("rate_margin"))
        .drop(*list(sum_inputs)[1:])
    )


def _review_count_aggs() -> list:
    return [
        count("*").alias("sampled"),
        count("is_mishandled").alias("reviewed"),
        count_if("is_mishandled").alias("mishandled"),
    ]
