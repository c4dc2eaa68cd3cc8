"""Conform workload feeds to a common schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from auditframe.functions.text import normalize_columns
from auditframe.operators.grouping import count_by_group
from auditframe.operators.stacking import union_with_schema
from auditframe.sources.schemas import BIGINT, TEXT, schema
from auditframe.sources.tables import SchemaError, Sources

READING_SCHEMA = schema(employee=TEXT, aspect=TEXT, volume=BIGINT, category=TEXT)

# Source columns, in READING_SCHEMA order, for feeds that use non-standard column names.
FEED_COLUMNS = {
    "registered_components": ("person", "aspect", "component_volume", "category"),
    "payment_requests": ("person", "request_status", "request_volume", "category"),
}


def consolidate(raw_feeds: DataFrame, *extra_columns: str) -> DataFrame:
    """Map a landing table containing multiple feeds to the reading schema in a single pass."""
    feed, columns = col("feed"), []
    for position, field in enumerate(READING_SCHEMA):
        value = col(field.name)
        for feed_name, source_columns in FEED_COLUMNS.items():
            if source_columns[position] != field.name:
                value = when(
                    feed == feed_name, col(source_columns[position])
                ).otherwise(value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return raw_feeds.select(*columns, *extra_columns)


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union separate four-column feeds into the reading schema, matching columns by position."""
    feeds = list(feeds)
    for index, feed in enumerate(feeds, start=1):
        if len(feed.columns) != len(READING_SCHEMA):
            raise SchemaError(
                f"feed {index} has {len(feed.columns)} columns, not {len(READING_SCHEMA)}"
            )
    return union_with_schema(READING_SCHEMA, feeds)


def normalise_readings(readings: DataFrame) -> DataFrame:
    """Normalize the text columns so that variants of a name or label compare equal."""
    text_columns = [
        name for name in ("employee", "aspect", "category") if name in readings.columns
    ]
    return readings.withColumns(
        dict(zip(text_columns, normalize_columns(*text_columns)))
    )


def build_feeds_from_sources(sources: Sources) -> DataFrame:
    """Count work items per feed, employee and aspect directly from the claims tables."""
    dashboard, payments, opinions = sources.open(
        "dashboard", "payments", "medical_decisions"
    )
    decided_by = when(isnotnull("decision_date"), col("decided_by")).alias("decided_by")
    components = dashboard.select(
        "component_id",
        "component_registered_by",
        "claim_type",
        decided_by,
        "component_status",
    )
    requests = payments.select("payment_id", "payment_registered_by", "payment_status")
    feeds = [
        components.distinct().selectExpr(
            "stack(2, 'registered_components', component_registered_by, claim_type,"
            " 'decisions', decided_by, component_status)"
        ),
        requests.distinct().select(lit("payment_requests"), *requests.columns[1:]),
        opinions.select(
            lit("medical_opinions"), "opinion_user_code", "medical_decision"
        ),
    ]
    work_items = union_with_schema(
        schema(feed=TEXT, employee=TEXT, aspect=TEXT), feeds
    ).dropna(subset=["employee"])
    return count_by_group(
        work_items, ["feed", *normalize_columns("employee", "aspect")], "volume"
    )
