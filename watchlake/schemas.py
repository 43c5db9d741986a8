"""Explicit schemas for the stored tables, so that no reader depends on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_FIELDS = (
    "user_id",
    "event_type",
    "timestamp",
    "device",
    "region",
    "watch_time",
    "content_id",
)
LINEAGE_FIELDS = ("_ingestion_ts", "_source_file")
CSV_HEADER = ",".join(RAW_FIELDS)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema.fields, *schema_of(**columns).fields])


RAW_SCHEMA = schema_of(**dict.fromkeys(RAW_FIELDS, StringType()))

BRONZE_SCHEMA = schema_of(**dict.fromkeys(RAW_FIELDS + LINEAGE_FIELDS, StringType()))

EVENTS_SCHEMA = schema_of(
    user_id=StringType(),
    event_type=StringType(),
    device=StringType(),
    region=StringType(),
    watch_time=DoubleType(),
    content_id=StringType(),
    hour=IntegerType(),
    day_of_week=IntegerType(),
    day_name=StringType(),
    is_weekend=BooleanType(),
    event_ts=TimestampNTZType(),
    activity_date=DateType(),
)

# `_spelling` is a signature of the raw formatting lost in cleaning. With the event columns it
# uniquely identifies the raw record, so late duplicates are detected without reading Bronze.
SILVER_SCHEMA = extend_schema(EVENTS_SCHEMA, _spelling=StringType())

QUARANTINE_SCHEMA = extend_schema(BRONZE_SCHEMA, reason=StringType())

LANDING_LINES_SCHEMA = schema_of(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

RUN_LOG_SCHEMA = schema_of(
    run_id=LongType(),
    run_timestamp=TimestampNTZType(),
    layer=StringType(),
    rows_processed=LongType(),
    status=StringType(),
    duration_sec=DoubleType(),
    notes=StringType(),
)

ACCOUNT_REVIEWS_SCHEMA = schema_of(
    review_id=LongType(),
    user_id=StringType(),
    verdict=StringType(),
    review_date=DateType(),
)

LOAD_MARKS_SCHEMA = schema_of(last_ingestion_ts=StringType(), updated_at=StringType())

WITHDRAWN_BATCHES_SCHEMA = schema_of(
    _ingestion_ts=StringType(), _source_file=StringType(), withdrawn_at=StringType()
)

HELD_FILES_SCHEMA = schema_of(
    _source_file=StringType(), missing=ArrayType(StringType())
)

# A batch's rejected records are counted under a null date.
BATCH_DATES_SCHEMA = schema_of(
    _ingestion_ts=StringType(), activity_date=DateType(), records=LongType()
)

TALLIES_SCHEMA = schema_of(
    dataset=StringType(),
    label=StringType(),
    user_id=StringType(),
    activity_date=DateType(),
    amount=LongType(),
    watch_time=DoubleType(),
    part=StringType(),
)
