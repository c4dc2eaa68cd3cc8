"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return ``base`` with ``columns`` appended, overriding the type of any that already exist."""
    return schema(**{field.name: field.dataType for field in base} | columns)


_CLAIM_FIELDS = {
    "business_line": TEXT,
    "claim_no": TEXT,
    "contract_no": TEXT,
    "contract_type": TEXT,
    "agreement_type": TEXT,
    "claim_type": TEXT,
    "claim_status": TEXT,
    "component_status": TEXT,
}
_COMPONENT_USER_FIELDS = {"component_registered_by": TEXT, "decided_by": TEXT}
_PAYMENT_USER_FIELDS = {"payment_registered_by": TEXT, "payment_approved_by": TEXT}
_CASE_FIELDS = {
    "period": INT,
    "decision_date": DATE,
    **_CLAIM_FIELDS,
    **_COMPONENT_USER_FIELDS,
}

# Case details shown to auditors, common to all pools.
CASE_DETAILS_SCHEMA = schema(
    **_CLAIM_FIELDS,
    payment_status=TEXT,
    requested_amount=MONEY,
    **_COMPONENT_USER_FIELDS,
    **_PAYMENT_USER_FIELDS,
)

TABLE_SCHEMAS = {
    "staff": schema(employee=TEXT, display_name=TEXT, team=TEXT),
    "roster_keys": schema(employee=TEXT, is_medical=BooleanType()),
    "claims": schema(claim_id=BIGINT, reported_date=DATE),
    "customer_contracts": schema(customer_contract_id=BIGINT, claim_id=BIGINT),
    "components": schema(
        component_id=BIGINT, customer_contract_id=BIGINT, registration_user_code=TEXT
    ),
    "dashboard": schema(component_id=BIGINT, **_CASE_FIELDS, loaded_at=TIME),
    "payments": schema(
        payment_id=BIGINT,
        **_CASE_FIELDS,
        payment_status=TEXT,
        requested_amount=MONEY,
        payout_amount=MONEY,
        **_PAYMENT_USER_FIELDS,
        loaded_at=TIME,
    ),
    "medical_decisions": schema(
        opinion_id=BIGINT,
        component_id=BIGINT,
        opinion_user_code=TEXT,
        medical_opinion_date=DATE,
        medical_decision=TEXT,
        loaded_at=TIME,
    ),
    "workload_feeds": schema(
        feed=TEXT,
        employee=TEXT,
        aspect=TEXT,
        volume=BIGINT,
        category=TEXT,
        person=TEXT,
        request_status=TEXT,
        component_volume=INT,
        request_volume=INT,
        loaded_at=TIME,
    ),
    "audit_history": schema(
        id=BIGINT,
        period=INT,
        employee=TEXT,
        **_CLAIM_FIELDS,
        payment_status=TEXT,
        requested_amount=TEXT,
        **_COMPONENT_USER_FIELDS,
        **_PAYMENT_USER_FIELDS,
        category=TEXT,
        loaded_at=TIME,
    ),
    "summary_history": schema(
        id=BIGINT,
        period=INT,
        employee=TEXT,
        fast_track=INT,
        refusal=INT,
        second_approval=INT,
        approval=INT,
        medical_opinion=INT,
        top_up=INT,
        loaded_at=TIME,
    ),
    "run_events": schema(
        run_id=BIGINT,
        job_name=TEXT,
        event_kind=TEXT,
        event_at=TIME,
        error_number=INT,
        error_severity=INT,
        error_state=INT,
        error_procedure=TEXT,
        error_line=INT,
        error_message=TEXT,
    ),
    "audit_case_links": schema(
        id=BIGINT, payment_id=BIGINT, component_id=BIGINT, opinion_id=BIGINT
    ),
    "audit_findings": schema(id=BIGINT, verdict=TEXT, reviewed_at=TIME),
}
