"""Reports based only on the stored sample and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from auditframe.audit.pools import CATEGORIES
from auditframe.functions.periods import period_like
from auditframe.functions.text import normalize_text, normalize_columns, matches_label
from auditframe.functions.values import choose_by_key, total
from auditframe.operators.grouping import count_by_group, sum_tables_by_key
from auditframe.operators.joins import lookup
from auditframe.plans.draw import EMPLOYEE_MONTH
from auditframe.plans.policy import CAP, STAGES

# Polish text for progress messages: the prefix and the label for each stage's cases.
PROGRESS_PREFIX = "Dla pracownika "
PROGRESS_LABELS = {
    "fast_track": "fast trackow",
    "refusal": "odmow",
    "second_approval": "akceptacji na druga reke",
    "approval": "akceptacji",
    "medical_opinion": "opinii medycznych",
    "top_up": "losowych uzupełnień",
}


def build_progress_messages(summaries: DataFrame) -> DataFrame:
    """Unpivot summaries to one row and message per stage. A null counter yields a null message."""
    counters = summaries.unpivot(
        ["id", *EMPLOYEE_MONTH], list(STAGES), "stage", "cases"
    )
    space = lit(" ")
    label = choose_by_key("stage", PROGRESS_LABELS)
    case_count = col("cases").cast("string")
    return counters.withColumn(
        "message",
        concat(lit(PROGRESS_PREFIX), "employee", space, case_count, space, label),
    )


def find_staff_under_quota(
    staff: DataFrame, summaries: DataFrame, month: str, quota: int = CAP
) -> DataFrame:
    """Filter ``staff`` to employees with a summary that reports fewer than ``quota`` cases.

    ``month`` is a string such as ``'201907'`` or a LIKE pattern such as ``'2019%'``.
    """
    join_key = normalize_text("employee").alias("key")
    under_quota = summaries.filter(
        period_like("period", month) & (total(STAGES) < quota)
    ).select(join_key)
    return lookup(
        staff.select("*", join_key), under_quota.distinct(), "key", "left_semi"
    ).drop("key")


def find_duplicate_summaries(summaries: DataFrame) -> DataFrame:
    """Return employee-months with multiple summaries. An empty result means the key is unique."""
    return (
        summaries.groupBy("period", *normalize_columns("employee"))
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("copies > 1")
    )


def reconcile_summaries(sample: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return employee-months whose reported totals or approvals differ from the stored sample."""
    is_approval = matches_label("category", CATEGORIES["approval"])
    stored_counts = sample.select(
        "period",
        *normalize_columns("employee"),
        lit(1).alias("stored_cases"),
        is_approval.cast("int").alias("stored_approvals"),
    )
    reported_counts = summaries.fillna(0, list(STAGES)).select(
        "period",
        *normalize_columns("employee"),
        total(STAGES).alias("reported_cases"),
        col("approval").alias("reported_approvals"),
        lit(1).alias("summary_rows"),
    )
    return (
        sum_tables_by_key([stored_counts, reported_counts], EMPLOYEE_MONTH)
        .filter(
            "stored_cases <> reported_cases OR stored_approvals <> reported_approvals"
        )
        .select(
            *EMPLOYEE_MONTH,
            "stored_cases",
            "reported_cases",
            "stored_approvals",
            "reported_approvals",
            "summary_rows",
        )
    )


def find_resampled_claims(sample: DataFrame) -> DataFrame:
    """Return claims sampled more than once, with how many employees and periods they span."""
    counts_per_audit = count_by_group(
        sample.dropna(subset=["claim_no"]),
        [*normalize_columns("claim_no", "employee"), "period"],
        "drawn",
    )
    return (
        counts_per_audit.groupBy("claim_no")
        .agg(
            F.sum("drawn").alias("draws"),
            count_distinct("employee").alias("employees"),
            count_distinct("period").alias("periods"),
            F.max("drawn").alias("most_in_one_audit"),
        )
        .filter("draws > 1")
    )
