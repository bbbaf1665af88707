"""Declared schemas of the input tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + _table(**columns).fields)


# One row per marketing contact ("deployment") with its outcome.
DEPLOYMENTS = _table(
    tactic_id=StringType(),
    client_id=StringType(),
    campaign_id=StringType(),
    campaign_name=StringType(),
    deployment_date=DateType(),
    channel=StringType(),
    creative_id=StringType(),
    segment=StringType(),
    offer_type=StringType(),
    response_flag=IntegerType(),
    response_date=DateType(),
    conversion_flag=IntegerType(),
    conversion_date=DateType(),
    revenue=DoubleType(),
)

# One row per line of a delivered CSV file, numbered from 1.
DEPLOYMENT_LINES = _table(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

# One row per record in a daily partition of an offer feed.
OFFER_PARTITIONS = _table(
    feed=StringType(),
    effect_date=DateType(),
    clnt_id=StringType(),
    offr_id=StringType(),
    campaign_id=StringType(),
    offer_status=StringType(),
    treatment_start_date=DateType(),
    treatment_end_date=DateType(),
)

# One row per delivery of a response, conversion or other outcome event.
OUTCOME_EVENTS = _table(
    event_id=LongType(),
    tactic_id=StringType(),
    client_id=StringType(),
    outcome_type=StringType(),
    event_time=TimestampType(),
    received_time=TimestampType(),
    revenue=DoubleType(),
)

# One row per campaign; a null end_date marks an open-ended campaign.
CAMPAIGNS = _table(
    campaign_id=StringType(),
    campaign_name=StringType(),
    start_date=DateType(),
    end_date=DateType(),
)

# One row per client assignment to the 'sent' or 'withheld' arm of an experiment that tests one additional contact.
CONTACT_EXPERIMENTS = _table(
    assignment_id=LongType(),
    client_id=StringType(),
    assigned_date=DateType(),
    channel=StringType(),
    arm=StringType(),
    conversion_flag=IntegerType(),
    revenue=DoubleType(),
)

# One row per booking of sending capacity for a 30-day planning period.
CHANNEL_CAPACITY = _table(
    booking_id=LongType(),
    period_start=DateType(),
    channel=StringType(),
    contacts=LongType(),
    cost_per_contact=DoubleType(),
)
