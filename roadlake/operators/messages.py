"""Operators over topic envelopes: payload quality, lateness, repeats, volumes, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.feeds import WATERMARK_DELAY_SECONDS
from roadlake.functions.codec import (check_fields, is_json_object, is_mistyped, iso_time, once, parse_common,
                                      parse_feed)
from roadlake.functions.timeutil import MICROS_PER_SECOND, seconds_between, utc_hour

DELAY_MICROS = WATERMARK_DELAY_SECONDS * MICROS_PER_SECOND
# Keys of a traffic payload that are never a camera.
NON_CAMERA_KEYS = ["id", "device_id", "timestamp", "snapshot"]


def _is_late(broker_ts: F.Column, event_ts: F.Column, delay_micros: int) -> F.Column:
    return (F.unix_micros(broker_ts) - F.unix_micros(event_ts)) > delay_micros


def classify(envelopes: DataFrame) -> DataFrame:
    """Envelopes with flags: ``empty``, ``unreadable``, ``mistyped``, ``missing_id``,
    ``missing_time``, plus ``raw_value`` (the payload text)."""
    text = F.col("value").cast("string")
    out = envelopes.select("*", text.alias("raw_value"), (text.isNull() | (text == "")).alias("empty"))
    has_id = F.coalesce(_is_text(F.try_variant_get(F.try_parse_json("raw_value"), "$.id", "variant")), F.lit(False))
    out = out.select("*", once(~F.col("empty") & is_json_object(F.col("raw_value")), "__object"))
    out = out.select("*", once(F.when(F.col("__object"), F.struct(
        check_fields(F.col("raw_value"), F.col("topic")).alias("fields"), has_id.alias("has_id"))), "__checked"))
    obj, checked = F.col("__object"), F.col("__checked")
    return out.select(
        "*", (~F.col("empty") & ~obj).alias("unreadable"),
        (obj & is_mistyped(checked["fields"], F.col("topic"))).alias("mistyped"),
        (obj & ~checked["has_id"]).alias("missing_id"),
        (obj & iso_time(checked["fields"]["time"]).isNull()).alias("missing_time")).drop("__object", "__checked")


def payload_quality_report(envelopes: DataFrame) -> DataFrame:
    """Per topic: messages, and how many are empty, unreadable, mistyped or lack id/time."""
    flags = ["empty", "unreadable", "mistyped", "missing_id", "missing_time"]
    names = {"empty": "empty_values"}
    return (classify(envelopes).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 *[F.count(F.when(F.col(f), 1)).alias(names.get(f, f)) for f in flags]))


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot be read against their feed schema, with the reason and raw text.

    Stateless, so it runs unchanged on a live stream beside the landing queries.
    """
    c = classify(envelopes)
    reason = (F.when(F.col("empty"), "empty").when(F.col("unreadable"), "unreadable")
              .when(F.col("mistyped"), "mistyped"))
    return (c.select("topic", "partition", "offset", reason.alias("reason"), "raw_value")
            .where(F.col("reason").isNotNull()))


def late_message_report(envelopes: DataFrame, delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Messages that reached the broker more than ``delay`` after their event time."""
    parsed = parse_common(envelopes, keep=["topic", "partition", "offset",
                                           F.col("timestamp").alias("broker_time")])
    late = parsed.where(F.col("timestamp").isNotNull()
                        & _is_late(F.col("broker_time"), F.col("timestamp"), delay_micros))
    return late.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"),
                       "broker_time",
                       seconds_between("broker_time", "timestamp").alias("delay_seconds"))


def duplicate_message_report(envelopes: DataFrame) -> DataFrame:
    """Records delivered more than once to a topic and how many distinct payloads they carry."""
    keyed = envelopes.where(F.col("key").isNotNull()).select(
        "topic", F.col("key").cast("string").alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
    # One row per (topic, key, payload) first, by the payload's hash, so that payloads aren't
    # shuffled; a NULL payload is a value of its own.
    per_value = keyed.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"))
    return (per_value.groupBy("topic", "key")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_values"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .where(F.col("copies") >= 2))


def hourly_feed_volume(envelopes: DataFrame, delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Per topic and event hour: messages, active devices and late arrivals."""
    parsed = parse_common(envelopes, keep=["topic", F.col("timestamp").alias("broker_time")])
    late = F.col("timestamp").isNotNull() & _is_late(F.col("broker_time"), F.col("timestamp"),
                                                     delay_micros)
    # One row per (topic, hour, device) first, so the distinct count needs no expansion of
    # the messages; a NULL device keeps its own row and is not counted as a device.
    per_device = parsed.groupBy("topic", utc_hour("timestamp").alias("hour_start"), "device_id") \
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("l"))
    return (per_device.groupBy("topic", "hour_start")
            .agg(F.sum("n").alias("messages"), F.count("device_id").alias("devices"),
                 F.sum("l").alias("late")))


def feed_watermarks(envelopes: DataFrame, delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Per topic: the latest parsed event time and the watermark it implies."""
    parsed = parse_common(envelopes, keep=["topic"]).where(F.col("timestamp").isNotNull())
    return (parsed.groupBy("topic").agg(F.max("timestamp").alias("max_event_time"))
            .withColumn("watermark", F.timestamp_micros(
                F.unix_micros("max_event_time") - F.lit(delay_micros))))


def delivery_audit(envelopes: DataFrame) -> DataFrame:
    """Messages per topic partition, repeats and unreadable values included."""
    return envelopes.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))


def undelivered_records(delivery_reports: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Records the producer tried to send that never arrived in their topic.

    Attempts are summarised per (topic, key) first, so the anti-join shuffles one row per
    record on each side. The latest report decides ``last_error``; a success and a failure
    logged at the same instant count as a success.
    """
    sent = (delivery_reports.where(F.col("key").isNotNull()).groupBy("topic", "key")
            .agg(F.min("reported_at").alias("first_attempt"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.max(F.struct("reported_at", F.col("error").isNull().alias("ok"), "error"))
                 .alias("__last")))
    received = (envelopes.where(F.col("key").isNotNull())
                .select("topic", F.col("key").cast("string").alias("key")).distinct())
    return (sent.join(received, ["topic", "key"], "left_anti")
            .select("topic", "key", "first_attempt", "attempts",
                    F.col("__last.error").alias("last_error")))


def lake_topic_reconciliation(lake: dict[str, DataFrame], envelopes: DataFrame) -> DataFrame:
    """Per topic: record ids in both the lake and the topic, only in the lake, only in the topic.

    One shuffle: ids from both sides are unioned with a side flag and reduced per
    (topic, id) with map-side partial aggregation, then counted per topic.
    """
    parts = []
    for feed in feeds.FEEDS:
        if feed.topic in lake:
            parts.append(lake[feed.topic].where(F.col("id").isNotNull())
                         .select(F.lit(feed.topic).alias("topic"), "id",
                                 F.lit(True).alias("in_lake"), F.lit(False).alias("in_topic")))
    topic_ids = (parse_common(envelopes, keep=["topic"]).where(F.col("id").isNotNull())
                 .select("topic", "id", F.lit(False).alias("in_lake"),
                         F.lit(True).alias("in_topic")))
    ids = topic_ids
    for p in parts:
        ids = ids.unionByName(p)
    per_id = ids.groupBy("topic", "id").agg(F.max("in_lake").alias("l"), F.max("in_topic").alias("t"))
    counts = per_id.groupBy("topic").agg(
        F.count(F.when(F.col("l") & F.col("t"), 1)).alias("in_both"),
        F.count(F.when(F.col("l") & ~F.col("t"), 1)).alias("lake_only"),
        F.count(F.when(~F.col("l") & F.col("t"), 1)).alias("topic_only"))
    all_topics = envelopes.sparkSession.createDataFrame(
        [(f.topic,) for f in feeds.FEEDS if f.topic in lake], "topic string")
    return (all_topics.join(counts, "topic", "left")
            .select("topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ["in_both", "lake_only", "topic_only"]]))


def _is_text(v: F.Column) -> F.Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def _text_of(v: F.Column) -> F.Column:
    return F.variant_get(v, "$", "string")


def camera_of(text: F.Column) -> F.Column:
    """Camera of a traffic payload text: ``camera_id`` when that key holds a text, otherwise
    the smallest key (code-point order) whose value is a text equal to the key itself,
    ignoring the fixed payload keys."""
    def camera(as_map: F.Column) -> F.Column:
        self_keyed = F.map_filter(
            as_map, lambda k, v: _is_text(v) & (_text_of(v) == k) & ~k.isin(NON_CAMERA_KEYS))
        named = F.when(_is_text(as_map["camera_id"]), _text_of(as_map["camera_id"]))
        return F.coalesce(named, F.array_min(F.map_keys(self_keyed)))

    return F.transform(F.array(F.from_json(text, "map<string,variant>")), camera)[0]


def parse_traffic(envelopes: DataFrame, keep: list | None = None, fields: list[str] | None = None) -> DataFrame:
    """Traffic messages as feed rows, with the camera also where the producer keyed it by its value."""
    text = F.col("value").cast("string")
    camera = F.when(is_json_object(text), camera_of(text)).alias("__camera")
    rows = parse_feed(envelopes, feeds.TRAFFIC, fields, keep=[*(keep or []), camera])
    return rows.withColumn("camera_id", F.col("__camera")).drop("__camera")


def recover_camera_id(envelopes: DataFrame) -> DataFrame:
    """The camera of each traffic message, also where the producer keyed it by its value."""
    return parse_traffic(envelopes, ["partition", "offset"], ["id"])


def backfill_camera_ids(sightings: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Landed sightings whose missing camera is filled in from the messages of the same id.

    ``repaired`` marks the filled rows. Messages that name several cameras give the least one.
    Only rows without a camera meet the messages, so the other snapshots aren't shuffled.
    """
    found = (recover_camera_id(envelopes).where(F.col("id").isNotNull() & F.col("camera_id").isNotNull())
             .groupBy("id").agg(F.min("camera_id").alias("found")))
    lost = F.col("camera_id").isNull() & F.col("id").isNotNull()
    filled = (sightings.where(lost).join(found, "id", "left")
              .withColumn("camera_id", F.col("found")).withColumn("repaired", F.col("found").isNotNull()))
    return sightings.where(~lost).withColumn("repaired", F.lit(False)).unionByName(filled.drop("found"))


def approx_distinct_devices(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and event hour: exact messages and a HyperLogLog++ device estimate."""
    parsed = parse_common(envelopes, keep=["topic"]).where(
        F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    return (parsed.groupBy("topic", utc_hour("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("device_id", rsd).cast("double")
                 .alias("devices_estimate")))


def approx_top_devices(envelopes: DataFrame, support: float = 0.01) -> DataFrame:
    """Devices sending at least ``support`` of all messages that name a device.

    Counts are reduced map-side per task before the shuffle, so the hot device costs one
    partial count per task. The total is a scalar subquery over those per-device counts
    (the same aggregation, reused), so no row joins it and the messages are read once.
    """
    parsed = parse_common(envelopes).where(F.col("device_id").isNotNull())
    per_device = parsed.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_device.select(F.sum("n")).scalar()
    return (per_device.where(F.col("n") >= F.lit(support) * total)
            .select("device_id", F.col("n").cast("double").alias("messages_estimate")))


def ingest_latency_percentiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic and event hour: how long messages took to reach the broker.

    ``p50_delay_seconds``/``p95_delay_seconds`` come from a mergeable quantile summary (rank
    error at most n / accuracy), so a busy hour never needs its delays sorted in one task;
    ``max_delay_seconds`` and ``late`` (over the 2-minute watermark delay) are exact.
    """
    parsed = parse_common(envelopes, keep=["topic", F.col("timestamp").alias("broker_time")])
    timed = parsed.where(F.col("timestamp").isNotNull()).withColumn(
        "delay", seconds_between("broker_time", "timestamp"))
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (timed.groupBy("topic", utc_hour("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("__q"),
                 F.max("delay").alias("max_delay_seconds"),
                 F.count(F.when(F.col("delay") * MICROS_PER_SECOND > DELAY_MICROS, 1)).alias("late"))
            .select("topic", "hour_start", "messages", F.col("__q")[0].alias("p50_delay_seconds"),
                    F.col("__q")[1].alias("p95_delay_seconds"), "max_delay_seconds", "late"))
