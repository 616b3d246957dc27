"""Input schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: StructField, **types: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


# An event is one cart line together with the attributes of its order.
EVENT = _struct(
    order_id=LongType(),
    user_id=LongType(),
    product_id=LongType(),
    order_number=IntegerType(),
    order_dow=IntegerType(),
    order_hour_of_day=IntegerType(),
    days_since_prior_order=DoubleType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)
EVENT_FIELDS = tuple(EVENT.fieldNames())
ID_FIELDS = ("order_id", "user_id", "product_id")

# Deduplication key: events with the same key are duplicates, even if their other fields differ.
EVENT_KEY = ("order_id", "product_id", "add_to_cart_order")
EVENT_ATTRIBUTES = tuple(name for name in EVENT_FIELDS if name not in EVENT_KEY)

BRONZE = _struct(*EVENT, ingestion_timestamp=TimestampType())

ORDER_LINE = _struct(*(EVENT[name] for name in (*EVENT_KEY, "reordered")))
ORDER = _struct(
    EVENT["order_id"], *(field for field in EVENT if field.name not in ORDER_LINE.names)
)
ORDER_EXPORT = _struct(*ORDER, sales_channel=StringType())

MESSAGE = _struct(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
)
MESSAGE_POSITION = ("msg_partition", "msg_offset")

# A total order on messages that does not depend on when they are read.
SEND_ORDER = ("msg_timestamp", *MESSAGE_POSITION)

INBOX_FILE = _struct(
    file_path=StringType(),
    folder=StringType(),
    modified_at=TimestampType(),
    file_text=StringType(),
)

PRODUCT = _struct(
    product_id=LongType(),
    product_name=StringType(),
    aisle_id=LongType(),
    department_id=LongType(),
)
AISLE = _struct(aisle_id=LongType(), aisle=StringType())
DEPARTMENT = _struct(department_id=LongType(), department=StringType())

ERASURE_REQUEST = _struct(
    request_id=LongType(), user_id=LongType(), requested_at=TimestampType()
)
