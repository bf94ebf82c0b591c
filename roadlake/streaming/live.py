"""Live analytics on the topic streams.

Each function turns envelope streams into a streaming DataFrame; the caller picks the sink
and trigger. Windows, joins and tracks need rows before the watermark, and count each payload
id once among them; an id is forgotten once the watermark passes its time. Alerts and curated
rows must appear however late they come, so ``AppendOnce`` finds their repeats in what is
already written instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import feeds
from roadlake.feeds import WATERMARK_DELAY, Feed
from roadlake.functions import geo
from roadlake.functions.codec import is_json_object, parse_feed, parse_rows
from roadlake.functions.location import with_lat_lon
from roadlake.functions.timeutil import MICROS_PER_MINUTE, utc_date
from roadlake.operators import incidents, joins, tracks, windows
from roadlake.operators.messages import camera_of, parse_traffic
from roadlake.sources.lake import SnapshotTable
from roadlake.streaming import stateful


def parsed_messages(envelopes: DataFrame, feed: Feed, dedupe: bool = True,
                    watermark: str = WATERMARK_DELAY, recover_camera: bool = False) -> DataFrame:
    """A topic's messages as feed rows with the watermark; repeated payload ids once.

    Messages without an id are never merged with each other (they carry no identity).
    ``recover_camera`` fills traffic ``camera_id`` from a camera keyed by its own value.
    """
    keep = ["partition", "offset"]
    recover_camera = recover_camera and feed is feeds.TRAFFIC
    rows = parse_traffic(envelopes, keep) if recover_camera else parse_feed(envelopes, feed, keep=keep)
    if dedupe:  # rows without a time would stay in state for ever
        rows = rows.where(F.col("timestamp").isNotNull())
    rows = rows.withWatermark("timestamp", watermark)
    if dedupe:
        ident = F.coalesce(F.col("id"), F.concat(F.lit("\u0000"), F.col("partition").cast("string"),
                                                 F.lit(":"), F.col("offset").cast("string")))
        rows = rows.withColumn("__ident", ident).dropDuplicatesWithinWatermark(["__ident"])
        rows = rows.drop("__ident")
    return rows.drop("partition", "offset")


def with_ticks(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())


def vehicle_board(envelopes: DataFrame) -> DataFrame:
    """One row per device from its latest message of each topic; emit in update mode.

    One aggregation holds the latest message of every topic for each device, so state grows with the
    number of devices only and late messages count. A message is parsed once against the fields
    that the board needs of any topic.
    """
    wanted = {feeds.VEHICLE: ["location", "speed"], feeds.GPS: ["vehicleType"], feeds.TRAFFIC: ["camera_id"],
              feeds.WEATHER: ["weatherCondition", "airQualityIndex"], feeds.EMERGENCY: ["type", "status"]}
    fields = {f.name: f for feed, names in wanted.items() for f in feed.subset(["id", "device_id", "timestamp", *names]).fields}
    text, traffic = F.col("value").cast("string"), F.col("topic") == feeds.TRAFFIC.topic
    camera = F.when(traffic & is_json_object(text), camera_of(text)).alias("camera")
    rows = parse_rows(envelopes.where(F.col("topic").isin(list(feeds.BY_TOPIC))), T.StructType(list(fields.values())),
                      keep=["topic", "partition", "offset", camera]).withColumn("camera_id", F.col("camera"))
    latest = with_ticks(rows).groupBy("device_id").agg(
        F.max("timestamp").alias("last_seen"),
        *[F.max(F.when(F.col("topic") == feed.topic, F.struct("timestamp", "id", "offset", "partition", *names))).alias(feed.name)
          for feed, names in wanted.items()])
    incident = F.when(incidents.is_active_incident("emergency.status", "emergency.type"), F.col("emergency.type"))
    return with_lat_lon(latest, "vehicle.location").select(
        "device_id", "last_seen", "lat", "lon", "vehicle.speed", "gps.vehicleType", "traffic.camera_id",
        "weather.weatherCondition", "weather.airQualityIndex", incident.alias("incident_type"))


def incident_warnings(envelopes: DataFrame, ahead: float = 0.1, minutes: int = 30, route: geo.Route = geo.CORRIDOR) -> DataFrame:
    """Vehicles that come up to another's active incident: a row for each message on the road shortly before it.

    A message counts if it is from the ``minutes`` after the incident and at most the part ``ahead`` of
    the route behind it. Both streams meet by road section and time slot, which spreads a busy road; the
    time range lets Spark forget incidents and messages once the watermark has passed it. Pass the
    result to ``WarnOnce``.
    """
    slot = minutes * MICROS_PER_MINUTE // 3

    def on_route(feed: Feed, fields: list[str]) -> DataFrame:
        rows = with_lat_lon(with_ticks(parse_feed(envelopes, feed, ["device_id", "timestamp", "location", *fields])))
        return rows.where(F.col("lat").isNotNull()).withWatermark("timestamp", WATERMARK_DELAY).withColumn(
            "progress", geo.progress(F.col("lat"), F.col("lon"), route))

    place, time = F.col("progress") / ahead, F.unix_micros("timestamp") / slot
    reports = on_route(feeds.EMERGENCY, ["id", "type", "status"]).where(incidents.is_active_incident() & F.col("id").isNotNull())
    reports = reports.select(
        F.col("id").alias("incident_id"), "type", F.col("device_id").alias("reporter"), F.col("timestamp").alias("reported_at"),
        F.col("progress").alias("place"), F.explode(F.sequence(F.floor(place - 1.000001), F.floor(place))).alias("section"), time.alias("time"))
    reports = reports.withColumn("slot", F.explode(F.sequence(F.floor("time"), F.floor(F.col("time") + 3)))).drop("time")
    vehicles = on_route(feeds.VEHICLE, []).select(
        "device_id", F.col("timestamp").alias("warned_at"), "progress", F.floor(place).alias("section"), F.floor(time).alias("slot"))
    behind = F.col("place") - F.col("progress")
    met = vehicles.join(reports, ["section", "slot"]).where(
        (F.col("warned_at") >= F.col("reported_at")) & (F.col("warned_at") <= F.col("reported_at") + F.expr(f"INTERVAL {minutes} MINUTES"))
        & (F.col("device_id") != F.col("reporter")) & (behind > 0) & (behind <= ahead))
    return met.select("incident_id", "type", "device_id", "warned_at", utc_date("reported_at").alias("date"))


class WarnOnce:
    """Micro-batches of warnings appended to a table, one for each incident, type and vehicle.

    Earlier warnings about an incident have its date, so only those dates are read. A replayed batch
    finds its version complete and adds nothing.
    """

    KEY = ["incident_id", "type", "device_id"]

    def __init__(self, table: SnapshotTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*self.KEY).agg(F.min(F.struct("warned_at", "date")).alias("first")).select(*self.KEY, "first.*").persist()
        try:
            written = self.table.read_all(new.schema)
            if written is not None:
                dates = [r["date"] for r in new.select("date").distinct().collect()]
                new = new.join(written.where(F.col("date").isin(dates)), self.KEY, "left_anti")
            self.table.publish(new, batch_id, partition_by=["date"])
        finally:
            new.unpersist()


def latest_position_updates(envelopes: DataFrame) -> DataFrame:
    """Per device, the latest reading so far; emit in update mode."""
    v = parsed_messages(envelopes, feeds.VEHICLE, dedupe=False)
    return tracks.latest_position(v)


def traffic_windows(envelopes: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per camera and minute, closed by the watermark: sightings and vehicle speed."""
    t = with_ticks(parsed_messages(envelopes, feeds.TRAFFIC, recover_camera=True))
    t = t.where(F.col("camera_id").isNotNull())
    v = with_ticks(parsed_messages(envelopes, feeds.VEHICLE))
    pairs = windows.sightings_with_speed(t, v, clean=False)
    return windows.speed_windows(pairs, size)


def congestion(envelopes: DataFrame, below: float = 60.0, min_sightings: int = 3) -> DataFrame:
    return windows.congestion(traffic_windows(envelopes), below, min_sightings)


def weather_windows(envelopes: DataFrame, size: str = "5 minutes") -> DataFrame:
    w = parsed_messages(envelopes, feeds.WEATHER).where(F.col("timestamp").isNotNull())
    return windows.weather_windows(w, size)


def join_feeds(envelopes: DataFrame) -> DataFrame:
    """Five-way inner stream join on (device_id, timestamp); the watermark on every feed and
    the time in the join key let Spark drop join state once the watermark passes."""
    parts = [with_ticks(parsed_messages(envelopes, f)) for f in feeds.FEEDS]
    return joins.join_feeds(*parts, clean=False)


def dedup_feed(envelopes: DataFrame) -> DataFrame:
    """Complete vehicle rows as they stream, location unpacked and dated; for ``AppendOnce``."""
    v = parse_feed(envelopes, feeds.VEHICLE, keep=["partition", "offset"]).where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    v = with_lat_lon(v, drop=True).withColumn("date", utc_date("timestamp"))
    return v.select("partition", "offset", "id", "device_id", "timestamp", "lat", "lon", "speed", "direction", "make",
                    "model", "year", "fuelType", "date")


def active_incidents(envelopes: DataFrame) -> DataFrame:
    """Alerts for active incidents of a real type, with their UTC date; for ``AppendOnce``."""
    e = parse_feed(envelopes, feeds.EMERGENCY, keep=["partition", "offset"]).where(incidents.is_active_incident())
    alerts = with_lat_lon(e, drop=True).withColumn("date", utc_date("timestamp"))
    return alerts.select("partition", "offset", "id", "incidentId", "device_id", "timestamp", "type", "lat", "lon",
                         "description", "date")


class AppendOnce:
    """Micro-batches appended to a table by date, each id once, however late it comes.

    Of several rows with an id in a micro-batch, that with the least (partition, offset) counts.
    Ids that the table already has on the batch's dates are skipped. Rows without an id have no
    identity and all stay. A replayed batch finds its version complete and adds nothing.
    """

    def __init__(self, table: SnapshotTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = F.coalesce(F.col("id"), F.concat(F.lit("\u0000"), F.concat_ws(":", "partition", "offset")))
        rows = batch.withColumn("__key", key).groupBy("__key").agg(
            F.min_by(F.struct(*batch.columns), F.struct("partition", "offset")).alias("r")).select("r.*")
        rows = rows.drop("partition", "offset").persist()
        try:
            written = self.table.read_all(rows.schema)
            if written is not None:
                dates = [r[0] for r in rows.select("date").distinct().collect()]
                known = written.where(F.col("date").isin([d for d in dates if d is not None]) | F.col("date").isNull())
                new = rows.join(known.select("id"), "id", "left_anti").select(*rows.columns)
            else:
                new = rows
            self.table.publish(new, batch_id, partition_by=["date"])
        finally:
            rows.unpersist()


def delivery_counts(envelopes: DataFrame) -> DataFrame:
    """Running messages per topic partition (complete mode); each micro-batch also reports
    its own count as the observed metric ``delivered``."""
    observed = envelopes.observe("delivered", F.count(F.lit(1)).alias("messages"))
    return observed.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))


def cut_at_arrival(envelopes: DataFrame, route: geo.Route = geo.CORRIDOR) -> DataFrame:
    v = with_lat_lon(with_ticks(parsed_messages(envelopes, feeds.VEHICLE)))
    fn = stateful.cut_at_arrival_state(route.dest_lat, route.dest_lon, route.d_lat >= 0,
                                       route.d_lon >= 0)
    return stateful.apply_state(v, fn, stateful.CUT_OUTPUT, stateful.CUT_STATE)


def trip_sessions(envelopes: DataFrame, gap_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    v = with_lat_lon(with_ticks(parsed_messages(envelopes, feeds.VEHICLE)))
    v = v.where(F.col("lat").isNotNull())
    fn = stateful.trip_sessions_state(gap_micros)
    return stateful.apply_state(v, fn, stateful.TRIP_OUTPUT, stateful.TRIP_STATE)
