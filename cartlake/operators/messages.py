"""Events to keyed JSON messages and back. Encoding and decoding work on batches and on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.cells import cast_cell
from cartlake.functions.numbers import finite_or_null
from cartlake.functions.rules import is_valid
from cartlake.functions.text import decode_utf8
from cartlake.schema import EVENT, EVENT_FIELDS, MESSAGE_POSITION

OFFSETS_PER_BLOCK = 16_384

# Holds a payload's text if the parser met any fault in it, be it one of syntax or only of a member's type.
_CORRUPT_RECORD_COLUMN = "_faulty_text"
_PARSED_SCHEMA = StructType(list(EVENT)).add(_CORRUPT_RECORD_COLUMN, "string")
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# The JSON parser gives up on a whole payload when it meets a number of more characters than this.
_MAX_NUMBER_LENGTH = 1000
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_OVERLONG_NUMBER = (
    rf"(?<=[:,\[\s])(?=[-+.\deE]{{{_MAX_NUMBER_LENGTH + 1}}}){_JSON_NUMBER}"
)


def encode_events(events: DataFrame) -> DataFrame:
    """One message per event: the order id as the key, and a JSON object with explicit nulls."""
    payload = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        F.col("order_id").cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode_events(messages: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """One event per message, after the message columns named in `keep`. No payload can fail the job.

    A member that is absent, mistyped or too large is null on its own; a payload that is not a JSON
    object in UTF-8 gives nine nulls.
    """

    def is_well_formed(parsed: Column) -> Column:
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | F.try_parse_json(parsed[_CORRUPT_RECORD_COLUMN]).isNotNull()
        )

    text = decode_utf8("msg_value")
    is_long = F.octet_length("msg_value") > _MAX_NUMBER_LENGTH
    readable = F.when(
        is_long, F.regexp_replace(text, _OVERLONG_NUMBER, "null")
    ).otherwise(text)
    # A generator parses each payload once. A projection would be copied into every later filter.
    parsed = F.array(F.from_json(readable, _PARSED_SCHEMA, _STRICT_JSON_OPTIONS))
    events = messages.select(
        *keep, F.inline_outer(F.filter(parsed, is_well_formed))
    ).drop(_CORRUPT_RECORD_COLUMN)
    return events.withColumn(
        "days_since_prior_order", finite_or_null(F.col("days_since_prior_order"))
    )


def parse_payload_fields() -> Column:
    """A payload's outermost members as a map of variants; null unless it is a JSON object in UTF-8."""
    return F.try_parse_json(decode_utf8("msg_value")).try_cast("map<string, variant>")


def repair_events(dead_letters: DataFrame) -> DataFrame:
    """The valid events that a lenient reading recovers from rejected messages, ready to be sent again.

    It accepts an array around the one object, names in any case, numbers in quotes or with a zero
    fraction, and true or false as the reorder flag. It never guesses a value that is not there.
    """
    as_objects = F.try_parse_json(decode_utf8("msg_value")).try_cast(
        "array<map<string, variant>>"
    )
    members = F.coalesce(
        parse_payload_fields(), F.when(F.array_size(as_objects) == 1, as_objects[0])
    )

    def text_of(name: str) -> Column:
        values = F.map_values(
            F.map_filter("members", lambda member, _: F.lower(member) == name)
        )
        return F.when(F.array_size(values) == 1, values[0].cast("string")).alias(name)

    return (
        dead_letters.withColumn("members", members)
        .select(
            *MESSAGE_POSITION, F.inline(F.array(F.struct(*map(text_of, EVENT_FIELDS))))
        )
        .replace({"true": "1", "false": "0"}, subset=["reordered"])
        .withColumns(
            {
                field.name: cast_cell(F.col(field.name), field.dataType)
                for field in EVENT
            }
        )
        .filter(is_valid())
    )


def offset_block(size: int = OFFSETS_PER_BLOCK) -> Column:
    """The first offset of a message's block. Offsets are unique, so a block has at most `size` messages."""
    return F.col("msg_offset") - F.pmod("msg_offset", F.lit(size))


def preview_messages(messages: DataFrame, count: int = 10) -> DataFrame:
    """The first messages by partition and offset, with key and value as unparsed text."""
    key = F.when(F.length("msg_key") > 0, decode_utf8("msg_key"))
    first = messages.orderBy(*MESSAGE_POSITION).limit(count)
    return first.select(
        *MESSAGE_POSITION,
        key.alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )
