"""JSON payload codec: envelopes to typed feed rows and typed rows back to payloads.

Parsing follows the ingestion rules: UTF-8 JSON objects, case-sensitive field names,
missing/unknown keys ignored, integers widened into doubles, a field of the wrong JSON
type NULL while the others are kept, zone-less time text read as UTC, and a NULL, empty
or non-object value giving an all-NULL row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.feeds import COMMON_SCHEMA, FEEDS, Feed
from roadlake.functions.location import lat_lon, location_array

CORRUPT = "_corrupt_record"
# Zone applied to payload times that carry no offset.
SOURCE_ZONE = "UTC"
# Times are written with microseconds and no zone, in UTC.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# A full ISO-8601 date and time, with an offset or without.
OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})"
ISO_TIME = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?{OFFSET}?$"


def decode_key_value(envelopes: DataFrame) -> DataFrame:
    """Key and payload as UTF-8 text, unparsed."""
    return envelopes.select(F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"))


def iso_time(text: Column, source_zone: str = SOURCE_ZONE) -> Column:
    """The instant of a full ISO-8601 text, read in ``source_zone`` if it has no offset; else NULL.

    A plain cast would also take a time of day, as that time today, or a date in parts.
    """
    zoned = F.when(text.rlike(OFFSET + "$"), text).otherwise(F.concat(text, F.lit(f" {source_zone}")))
    return F.when(text.rlike(ISO_TIME), zoned.try_cast("timestamp"))


def _text_times(schema: T.StructType) -> list[T.StructField]:
    return [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
            for f in schema.fields]


def _objects(value_text: Column, schema: T.StructType) -> Column:
    """The JSON objects that a text holds, times still as text; only a text with just one is a payload.

    Read as the element of an array, an object with anything after it makes the array invalid or longer.
    """
    elements = F.when(value_text.rlike(r"^\s*[{]"), F.concat(F.lit("["), value_text, F.lit("]")))
    return F.from_json(elements, T.ArrayType(T.StructType(_text_times(schema))), {"allowNonNumericNumbers": "false"})


def _payload_fields(objects: Column, schema: T.StructType, source_zone: str) -> list[Column]:
    payload = F.when(F.size(objects) == 1, objects[0])
    return [(iso_time(payload[f.name], source_zone) if isinstance(f.dataType, T.TimestampType) else payload[f.name])
            .alias(f.name) for f in schema.fields]


def once(value: Column, name: str) -> Column:
    """``value`` under ``name``, computed once for each row however often later steps use it.

    Filters and columns that use the name can't bring a copy of the expression with them, as the
    optimizer doesn't move them past a generator.
    """
    return F.explode(F.array(value)).alias(name)


def parse_payload(value_text: Column, schema: T.StructType, source_zone: str = SOURCE_ZONE) -> Column:
    """A payload's fields by the ingestion rules; NULL unless the text is one JSON object.

    For single columns; ``parse_rows`` is faster where several fields are used.
    """
    def payload(objects: Column) -> Column:
        return F.when(F.size(objects) == 1, F.struct(*_payload_fields(objects, schema, source_zone)))

    return F.transform(F.array(_objects(value_text, schema)), payload)[0]


def parse_rows(envelopes: DataFrame, schema: T.StructType, keep: list | None = None,
               source_zone: str = SOURCE_ZONE) -> DataFrame:
    """``keep`` and the payload's fields of each message, whose text is parsed once."""
    parsed = envelopes.select(*(keep or []), once(_objects(F.col("value").cast("string"), schema), "__objects"))
    return parsed.select("*", *_payload_fields(F.col("__objects"), schema, source_zone)).drop("__objects")


def parse_feed(envelopes: DataFrame, feed: Feed, fields: list[str] | None = None,
               keep: list | None = None, source_zone: str = SOURCE_ZONE) -> DataFrame:
    """Rows of one topic parsed against the feed schema, one output row per message.

    ``fields`` restricts the parsed fields (each field parses independently, so values
    agree with a full parse); ``keep`` carries envelope columns along.
    """
    schema = feed.schema if fields is None else feed.subset(fields)
    return parse_rows(envelopes.where(F.col("topic") == feed.topic), schema, keep, source_zone)


def parse_common(envelopes: DataFrame, keep: list | None = None,
                 source_zone: str = SOURCE_ZONE) -> DataFrame:
    """``id``, ``device_id`` and ``timestamp`` of every message of the five topics.

    These three fields have the same type in every feed schema, so one parse serves all
    topics in a single scan.
    """
    return parse_rows(envelopes.where(F.col("topic").isin([f.topic for f in FEEDS])), COMMON_SCHEMA, keep, source_zone)


def is_json_object(value_text: Column) -> Column:
    """True when the text is one JSON object and nothing more.

    As the only element of an array it counts as one; anything before or after it makes the
    array invalid or longer.
    """
    elements = F.json_array_length(F.concat(F.lit("["), value_text, F.lit("]")))
    return F.coalesce(value_text.rlike(r"^\s*[{]") & (elements == 1), F.lit(False))


def check_fields(value_text: Column, topic: Column) -> Column:
    """Whether the parser finds a schema field of the wrong JSON type (``corrupt``), and the ``time`` text.

    Evaluate only on values that are JSON objects. Each is parsed once, against its topic's schema.
    """
    def checked(schema: T.StructType) -> Column:
        fields = T.StructType([*_text_times(schema), T.StructField(CORRUPT, T.StringType())])
        parsed = F.from_json(value_text, fields, {"columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"})
        return F.transform(F.array(parsed), lambda p: F.struct(
            p[CORRUPT].isNotNull().alias("corrupt"), p["timestamp"].alias("time")))[0]

    branch = F
    for feed in FEEDS:
        branch = branch.when(topic == feed.topic, checked(feed.schema))
    return branch.otherwise(F.transform(F.array(checked(COMMON_SCHEMA)), lambda p: p.withField("corrupt", F.lit(False)))[0])


def mistyped(value_text: Column, topic: Column, source_zone: str = SOURCE_ZONE) -> Column:
    """True when a JSON object holds some schema field with a value of the wrong JSON type."""
    return F.transform(F.array(check_fields(value_text, topic)), lambda p: is_mistyped(p, topic, source_zone))[0]


def is_mistyped(checked: Column, topic: Column, source_zone: str = SOURCE_ZONE) -> Column:
    """As ``mistyped``, from the result of ``check_fields``."""
    bad_time = checked["time"].isNotNull() & iso_time(checked["time"], source_zone).isNull()
    return topic.isin([f.topic for f in FEEDS]) & (checked["corrupt"] | bad_time)


def payload_struct(feed: Feed, columns: dict[str, Column] | None = None,
                   vehicle_type_default: str | None = None) -> Column:
    """Struct of a feed's payload fields in schema order, location as a two-number array.

    ``columns`` maps field names to the columns holding them (default: same-named columns);
    ``vehicle_type_default`` fills a missing vehicle type.
    """
    fields = []
    for name in feed.columns:
        col = (columns or {}).get(name, F.col(name))
        if name == "location":
            lat, lon = lat_lon(col)
            col = location_array(lat, lon)
        elif name == "vehicleType" and vehicle_type_default is not None:
            col = F.coalesce(col, F.lit(vehicle_type_default))
        fields.append(col.alias(name))
    return F.struct(*fields)


def to_payload(struct_col: Column) -> Column:
    """JSON text of a payload struct: NULL fields left out, microsecond UTC times."""
    return F.to_json(struct_col, {"timestampFormat": PAYLOAD_TIME_FORMAT,
                                  "timeZone": SOURCE_ZONE, "ignoreNullFields": "true"})


def encode_json(df: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows of ``feed`` as ``(topic, id, value)`` payload rows."""
    return df.select(F.lit(feed.topic).alias("topic"), F.col("id"),
                     to_payload(payload_struct(feed)).alias("value"))
