"""Schemas and constants for the records that the platform reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 6)
TOTAL = DecimalType(18, 2)
AMOUNT = DecimalType(28, 2)

# Valid order statuses.
PLACED, SHIPPED, DELIVERED, CANCELLED = STATUSES = (
    "PLACED",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
)

# Ingestion lane names, as written to the ``source`` column.
BATCH, STREAMING, UPLOAD = LANES = ("batch", "streaming", "upload")

# Fields required in every order event.
REQUIRED_EVENT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_status",
    "region",
    "event_timestamp",
)

# Bucket prefixes for incoming uploads and rejected files.
UPLOAD_PREFIX = "raw/uploads/"
REJECTED_PREFIX = "raw/rejected/"


def nullable_schema(**fields: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SOURCE_ORDER_SCHEMA = nullable_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=INT,
    unit_price=DecimalType(10, 2),
    order_status=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    region=STRING,
)

STAGED_ORDER_SCHEMA = nullable_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=LONG,
    unit_price=PRICE,
    order_total=TOTAL,
    order_status=STRING,
    region=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    order_date=DATE,
    source=STRING,
    ingested_at=TIMESTAMP,
)

MESSAGE_SCHEMA = nullable_schema(
    message_id=LONG, publish_time=TIMESTAMP, payload=BINARY
)

EVENT_FILE_SCHEMA = nullable_schema(file_name=STRING, content=STRING)

NOTIFICATION_SCHEMA = nullable_schema(
    object_id=LONG, object_name=STRING, finalized_at=TIMESTAMP
)

BUCKET_OBJECT_SCHEMA = nullable_schema(
    object_id=LONG, object_name=STRING, finalized_at=TIMESTAMP, content=BINARY
)

PRODUCT_SCHEMA = nullable_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    list_price=DecimalType(10, 2),
)

ERASURE_REQUEST_SCHEMA = nullable_schema(
    request_id=LONG, customer_id=STRING, requested_at=TIMESTAMP
)

SOURCE_COLUMNS = tuple(SOURCE_ORDER_SCHEMA.names)
STAGED_COLUMNS = tuple(STAGED_ORDER_SCHEMA.names)

# Staged rows that match on these columns are duplicate loads of the same record.
RECORD_COLUMNS = tuple(name for name in STAGED_COLUMNS if name != "ingested_at")
