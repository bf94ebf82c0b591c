"""The five telemetry feeds: topic, lake table and payload schema of each.

One registry serves the producer side (encoding, publishing) and the consumer side
(parsing, landing), so topic names and schemas cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Event-time watermark delay the ingestion job declares on every feed.
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_SECONDS = 120

# Envelope of a topic message, as the Kafka source presents it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


_TYPES = {"string": T.StringType(), "timestamp": T.TimestampType(), "double": T.DoubleType(),
          "int": T.IntegerType(), "bigint": T.LongType()}


def _schema(ddl: str) -> T.StructType:
    """A flat, all-nullable schema from ``"name type, ..."`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Feed:
    """One telemetry feed."""

    name: str
    topic: str
    table: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def has_location(self) -> bool:
        return "location" in self.columns

    def subset(self, names: list[str]) -> T.StructType:
        """The payload schema restricted to ``names`` (parsing is per field, so values agree)."""
        return T.StructType([f for f in self.schema.fields if f.name in names])


# Payload schemas, fields in stored order. The vehicle topic name keeps the producer's
# spelling "vehical_data" so existing topics and lake folders stay readable.
VEHICLE = Feed("vehicle", "vehical_data", "vehicle_readings", _schema(
    "id string, device_id string, timestamp timestamp, location string, speed double, "
    "direction string, make string, model string, year int, fuelType string"))
GPS = Feed("gps", "gps_data", "gps_readings", _schema(
    "id string, device_id string, timestamp timestamp, speed double, direction string, "
    "vehicleType string"))
TRAFFIC = Feed("traffic", "traffic_data", "camera_sightings", _schema(
    "id string, device_id string, camera_id string, timestamp timestamp, snapshot string"))
WEATHER = Feed("weather", "weather_data", "weather_readings", _schema(
    "id string, device_id string, location string, timestamp timestamp, temperature double, "
    "humidity int, windSpeed double, precipitation double, airQualityIndex double, "
    "weatherCondition string"))
EMERGENCY = Feed("emergency", "emergency_data", "incident_reports", _schema(
    "id string, device_id string, incidentId string, timestamp timestamp, location string, "
    "type string, status string, description string"))

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_NAME = {f.name: f for f in FEEDS}
BY_TOPIC = {f.topic: f for f in FEEDS}
BY_TABLE = {f.table: f for f in FEEDS}

# Fields every payload carries with the same type; one parse serves all topics.
COMMON_SCHEMA = _schema("id string, device_id string, timestamp timestamp")

# Table of the producer's delivery callbacks.
DELIVERY_REPORTS = "delivery_reports"
ENVELOPES = "feed_messages"
# Messages that reach the topics after those.
ARRIVALS = "arriving_messages"
