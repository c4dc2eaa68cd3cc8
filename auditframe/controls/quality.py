"""Data quality checks for source rows and user keys that would distort an audit."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.grouping import count_by_group, find_oversized_groups
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.operators.stacking import union_all
from auditframe.session import map_concurrently
from auditframe.sources.schemas import TEXT
from auditframe.sources.scratch import pin
from auditframe.sources.store import Store
from auditframe.sources.tables import Sources

QUARANTINE_TABLE = "source_issues"

# Maximum length of the string columns in the stored sample.
MAX_TEXT_LENGTH = 100

_UNDATED_DECISION = (
    "decision_date IS NULL AND upper(rtrim(component_status)) IN ('PAIDOUT', 'REFUSED')"
)


class _ValidationRules(NamedTuple):
    id_column: str
    owner_column: str
    conditions: dict[str, str]


_RULES_BY_TABLE = {
    "payments": _ValidationRules(
        "payment_id",
        "payment_registered_by",
        {"no_date": _UNDATED_DECISION, "no_payout": "payout_amount IS NULL"},
    ),
    "dashboard": _ValidationRules(
        "component_id", "component_registered_by", {"no_date": _UNDATED_DECISION}
    ),
    "medical_decisions": _ValidationRules(
        "opinion_id", "opinion_user_code", {"no_date": "medical_opinion_date IS NULL"}
    ),
}

USER_KEY_COLUMNS = {
    "payments": ("payment_registered_by", "payment_approved_by"),
    "dashboard": ("component_registered_by", "decided_by"),
    "components": ("registration_user_code",),
    "medical_decisions": ("opinion_user_code",),
}


def quarantine_invalid_rows(sources: Sources, store: Store) -> DataFrame:
    """Write one row per invalid source record and issue, with the full ``record`` as JSON."""
    tables = zip(_RULES_BY_TABLE, sources.open(*_RULES_BY_TABLE))
    issues = map_concurrently(sources.spark, lambda table: find_issues(*table), tables)
    return store.save(QUARANTINE_TABLE, union_all(issues))


def find_issues(table_name: str, df: DataFrame) -> DataFrame:
    """Return the data quality issues in ``payments``, ``dashboard`` or ``medical_decisions``.

    Duplicates are detected from the id column alone. If the duplicate ids are few enough to
    broadcast, only invalid rows are shuffled with all their columns.
    """
    rules = _RULES_BY_TABLE[table_name]
    text_cols = [field.name for field in df.schema if field.dataType == TEXT]
    conditions = {
        "repeated": "copies > 1",
        "no_owner": f"coalesce(rtrim({rules.owner_column}), '') = ''",
        "too_long": " OR ".join(map(_exceeds_max_length, text_cols)),
        **rules.conditions,
    }
    duplicate_ids = pin(find_oversized_groups(df, [rules.id_column], 1, "copies"))
    invalid_rows = (
        lookup(
            df,
            broadcast_if_small(duplicate_ids, duplicate_ids.count()),
            rules.id_column,
            "left",
        )
        .withColumns(
            {issue: expr(condition) for issue, condition in conditions.items()}
        )
        .filter(" OR ".join(conditions))
        .distinct()
    )
    issues = array(*(when(col(issue), issue) for issue in conditions))
    return invalid_rows.select(
        lit(table_name).alias("source_table"),
        col(rules.id_column).alias("source_id"),
        explode(issues).alias("issue"),
        coalesce("copies", lit(1)).alias("copies"),
        to_json(struct(*df.columns)).alias("record"),
    ).dropna(subset=["issue"])


def _exceeds_max_length(name: str) -> str:
    """Build a SQL length check that counts characters only if the byte length exceeds the limit."""
    return f"octet_length({name}) > {MAX_TEXT_LENGTH} AND length(rtrim({name})) > {MAX_TEXT_LENGTH}"


def extract_user_keys(sources: Sources) -> DataFrame:
    """Return every occurrence of a raw user key in the case tables, with its ``source_table``."""
    tables = zip(USER_KEY_COLUMNS.items(), sources.open(*USER_KEY_COLUMNS))
    raw_keys = union_all(
        df.select(
            lit(name).alias("source_table"), explode(array(*key_cols)).alias("spelling")
        )
        for (name, key_cols), df in tables
    )
    return raw_keys.dropna(subset=["spelling"])


def summarize_key_variants(sources: Sources) -> DataFrame:
    """Summarize the raw variants of each normalized user key and flag whether it is in ``staff``."""
    staff, *_ = sources.open("staff", *USER_KEY_COLUMNS)
    staff_keys = staff.select(
        *normalize_columns("employee"), lit(True).alias("in_staff")
    ).distinct()
    return (
        count_by_group(extract_user_keys(sources), ["spelling"], "mentions")
        .groupBy(normalize_text("spelling").alias("employee"))
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("spellings"),
            F.min("spelling").alias("first_spelling"),
        )
        .join(staff_keys, "employee", "left")
        .fillna(False, ["in_staff"])
    )
