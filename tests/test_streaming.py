"""Streaming jobs: restart and failure semantics, and output equal to the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.functions.codec import decode_key_value, parse_feed
from roadlake.operators import messages, windows
from roadlake.operators.cleaning import drop_null
from roadlake.plans import streams
from roadlake.sources.tables import read_envelopes, read_table
from tests.compare import spark_rows


def _multiset(df):
    return sorted(map(repr, spark_rows(df)[1]))


def _split_topic_log(root, folder, parts):
    """Copy feed_messages into ``parts`` files, oldest offsets first, one by one on demand."""
    table = pq.read_table(f"{root}/feed_messages.parquet").sort_by("timestamp")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)

    def publish(i):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       f"{folder}/part-{i:03d}.parquet")
    return publish, n


def _landed_counts(spark, pipeline):
    return {f.topic: pipeline.landed(f).count() for f in pipeline.feeds}


def _parsed(spark, root, feed, dedupe=True):
    rows = parse_feed(read_envelopes(spark, root), feed, keep=["partition", "offset"])
    if dedupe:
        ident = F.coalesce("id", F.concat(F.lit("#"), "partition", F.lit(":"), "offset"))
        rows = rows.withColumn("__i", ident).dropDuplicates(["__i", "timestamp"]).drop("__i")
    return rows.drop("partition", "offset")


def _final_watermark_micros(spark, root, topic_list):
    parsed = [_parsed(spark, root, feeds.BY_TOPIC[t]).agg(F.max("timestamp")).first()[0]
              for t in topic_list]
    least = min(parsed)
    micros = int(least.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000)
    return (micros // 1000) * 1000 - 120_000_000


SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_live_delivery_audit_and_replay_equal_batch(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    env = read_envelopes(spark, root)
    assert _multiset(streams.streaming_delivery_audit(spark, root)) == \
        _multiset(messages.delivery_audit(env))
    assert _multiset(streams.topic_replay(spark, root)) == \
        _multiset(env.where(F.col("topic") == streams.REPLAY_TOPIC))
    assert _multiset(streams.quarantine_bad_messages(spark, root)) == \
        _multiset(messages.quarantine(env))
    arriving = read_table(spark, root, feeds.ARRIVALS).where(F.col("topic") == streams.REPLAY_TOPIC)
    tail = streams.tail_topic_console(spark, root)
    assert tail.count() > 0 and _multiset(tail) == _multiset(decode_key_value(arriving))


@pytest.mark.parametrize("scale", SCALES)
def test_live_windows_equal_batch_on_closed_windows(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    w_traffic = _final_watermark_micros(spark, root, ["traffic_data", "vehical_data"])
    t = drop_null(_parsed(spark, root, feeds.TRAFFIC), "device_id", "timestamp")
    env_t = read_envelopes(spark, root).where(F.col("topic") == "traffic_data")
    cams = messages.recover_camera_id(env_t).select("partition", "offset", F.col("camera_id").alias("cam"))
    t = (parse_feed(read_envelopes(spark, root), feeds.TRAFFIC, keep=["partition", "offset"])
         .join(cams, ["partition", "offset"]).withColumn("camera_id", F.col("cam")).drop("cam"))
    ident = F.coalesce("id", F.concat(F.lit("#"), "partition", F.lit(":"), "offset"))
    t = drop_null(t.withColumn("__i", ident).dropDuplicates(["__i", "timestamp"]),
                  "device_id", "timestamp", "camera_id")
    v = drop_null(_parsed(spark, root, feeds.VEHICLE), "device_id", "timestamp")
    batch = windows.speed_windows(windows.sightings_with_speed(t, v, clean=False))
    closed = batch.where(F.unix_micros("window_end") <= w_traffic)
    assert _multiset(streams.streaming_traffic_windows(spark, root)) == _multiset(closed)
    assert _multiset(streams.streaming_congestion(spark, root)) == \
        _multiset(windows.congestion(closed))

    w_weather = _final_watermark_micros(spark, root, ["weather_data"])
    wb = windows.weather_windows(drop_null(_parsed(spark, root, feeds.WEATHER), "timestamp"))
    assert _multiset(streams.streaming_weather_windows(spark, root)) == \
        _multiset(wb.where(F.unix_micros("window_end") <= w_weather))


@pytest.mark.parametrize("scale", SCALES)
def test_live_join_and_dedup_equal_batch(spark, data_root, scale):
    from roadlake.operators import joins
    root = f"{data_root}/{scale}"
    parts = [drop_null(_parsed(spark, root, f), "device_id", "timestamp") for f in feeds.FEEDS]
    assert _multiset(streams.streaming_join_feeds(spark, root)) == \
        _multiset(joins.join_feeds(*parts, clean=False))
    live = streams.streaming_dedup_feed(spark, root)
    assert live.count() == live.select("id").distinct().count()
    ids = _parsed(spark, root, feeds.VEHICLE, dedupe=False).where("id IS NOT NULL AND timestamp IS NOT NULL")
    assert live.count() == ids.select("id").distinct().count()


def _publish_in_event_order(spark, root, folder, parts):
    """Split the topic log into ``parts`` files by parsed event time (no message is late)."""
    import pyarrow as pa
    from roadlake.functions.codec import parse_common
    env = read_envelopes(spark, root)
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in
             parse_common(env, keep=["topic", "partition", "offset"]).collect()}
    table = pq.read_table(f"{root}/feed_messages.parquet")
    rows = table.to_pylist()
    far = __import__("datetime").datetime.max
    rows.sort(key=lambda r: (times.get((r["topic"], r["partition"], r["offset"])) or far)
              .replace(tzinfo=None))
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // parts)

    def publish(i):
        chunk = rows[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema),
                       f"{folder}/part-{i:03d}.parquet")
    return publish
