"""Producer side: landed or wide rows back to keyed JSON messages for the feed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.functions.codec import encode_json, payload_struct, to_payload

# Where each feed's fields sit in a wide tick row (see ``joins.WIDE_TICK_COLUMNS``).
WIDE_FIELDS = {
    "vehicle": {"id": "vehicle_id", "direction": "vehicle_direction"},
    "gps": {"id": "gps_id", "speed": "gps_speed", "direction": "gps_direction"},
    "traffic": {"id": "traffic_id"},
    "weather": {"id": "weather_id", "location": "weather_location"},
    "emergency": {"id": "emergency_id", "location": "emergency_location"},
}
# The producer's default vehicle type when a tick has none.
DEFAULT_VEHICLE_TYPE = "private"


def encode_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``(topic, id, value)`` for every row of the landed tables, keyed by feed name."""
    out = None
    for feed in feeds.FEEDS:
        if feed.name in tables:
            part = encode_json(tables[feed.name].select(*feed.columns), feed)
            out = part if out is None else out.unionByName(part)
    return out


def as_messages(encoded: DataFrame) -> DataFrame:
    """Kafka-style ``(topic, key, value)``: UTF-8 bytes of the id and of the payload."""
    return encoded.select("topic", F.encode("id", "UTF-8").alias("key"),
                          F.encode("value", "UTF-8").alias("value"))


def split_ticks(wide: DataFrame) -> DataFrame:
    """Five messages per wide tick row, one per feed, sharing device and time.

    One pass: each row emits an array of five (topic, key, value) structs that ``inline``
    expands, so no per-feed scan or union is needed.
    """
    structs = []
    for feed in feeds.FEEDS:
        rename = WIDE_FIELDS[feed.name]
        cols = {c: F.col(rename.get(c, c)) for c in feed.columns}
        payload = payload_struct(feed, cols, vehicle_type_default=DEFAULT_VEHICLE_TYPE)
        structs.append(F.struct(F.lit(feed.topic).alias("topic"), cols["id"].alias("key"),
                                to_payload(payload).alias("value")))
    return wide.select(F.inline(F.array(*structs)))
