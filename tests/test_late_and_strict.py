"""Strict payload parsing, late rows in live jobs, and starting and stopping; rows are made up for the tests."""

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.functions.codec import is_json_object, parse_payload
from roadlake.functions.location import lat_lon
from roadlake.plans import streams
from roadlake.sources.lake import guard_sink
from roadlake.sources.transport import ENVELOPE_SCHEMA, ParquetTransport
from roadlake.streaming import live
from roadlake.streaming.runner import await_all

NOON = dt.datetime(2025, 6, 2, 12, 0)


@pytest.mark.parametrize("text, whole, time_read", [
    ('{"timestamp": "2025-06-02T10:00:00"}', True, dt.datetime(2025, 6, 2, 10)),
    ('{"timestamp": "2025-06-02T10:00:00.5+05:30"}', True, dt.datetime(2025, 6, 2, 4, 30, 0, 500000)),
    ('{"timestamp": "T10:00:00"}', True, None),
    ('{"timestamp": "2025-6-2"}', True, None),
    ('{"timestamp": 1748858400}', True, None),
    ('{"timestamp": "2025-06-02T10:00:00"} junk', False, None),
    ('{"timestamp": "2025-06-02T10:00:00"}{"id": "b"}', False, None),
    ('[{"timestamp": "2025-06-02T10:00:00"}]', False, None),
])
def test_only_whole_objects_and_full_times_are_read(spark, text, whole, time_read):
    row = spark.createDataFrame([(text,)], "v string").select(
        is_json_object(F.col("v")).alias("o"),
        parse_payload(F.col("v"), feeds.COMMON_SCHEMA)["timestamp"].cast("string").alias("t")).first()
    assert row["o"] is whole
    assert row["t"] == (None if time_read is None else str(time_read).removesuffix("00000"))


def test_numbers_and_locations_are_strict(spark):
    df = spark.createDataFrame([('{"speed": "NaN"}', "[1,2] x"), ('{"speed": 3}', "[1,2]")], "v string, l string")
    rows = df.select(parse_payload(F.col("v"), feeds.VEHICLE.subset(["speed"]))["speed"], lat_lon("l")[0]).collect()
    assert [tuple(r) for r in rows] == [(None, None), (3.0, 1.0)]


def _send(spark, folder, feed, first_offset, payloads):
    rows = [(None, bytearray(json.dumps(p) if isinstance(p, dict) else p, "utf-8"), feed.topic, 0, first_offset + i, NOON, 0)
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_alerts_and_rows_appear_once(spark):
    work = tempfile.mkdtemp()
    alert = {"type": "Fire", "status": "Active", "device_id": "d"}
    at = lambda minute: f"2025-06-02T12:{minute:02d}:00"
    for feed, extra, job in ((feeds.EMERGENCY, alert, live.active_incidents), (feeds.VEHICLE, {"device_id": "d"}, live.dedup_feed)):
        topic, out = f"{work}/{feed.name}", f"{work}/out-{feed.name}"
        found = []
        for step, payloads in enumerate([[{"id": "a", "timestamp": at(50)}, {"id": "a", "timestamp": at(50)}],
                                         [{"id": "late", "timestamp": at(10)}, {"id": "a", "timestamp": at(50)}, {}]]):
            _send(spark, topic, feed, 10 * step, [{**extra, **p} if p else "junk" for p in payloads])
            stream = job(ParquetTransport(topic).read_stream(spark, [feed.topic]))
            found.append(sorted(r["id"] for r in streams.append_once(spark, stream, out, f"once_{feed.name}").collect()))
        assert found == [["a"], ["a", "late"]]


def test_windows_count_an_id_once_and_forget_junk(spark):
    work = tempfile.mkdtemp()
    rows = [{"id": "a", "timestamp": "2025-06-02T12:00:01", "weatherCondition": "Sunny"},
            {"id": "a", "timestamp": "2025-06-02T12:00:02", "weatherCondition": "Sunny"}, *["junk"] * 20,
            {"id": "z", "timestamp": "2025-06-02T13:00:00", "weatherCondition": "Rainy"}]
    _send(spark, f"{work}/topic", feeds.WEATHER, 0, rows)
    stream = live.weather_windows(ParquetTransport(f"{work}/topic").read_stream(spark, [feeds.WEATHER.topic]))
    query = (stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/c")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [(r["weatherCondition"], r["readings"]) for r in spark.read.parquet(f"{work}/out").collect()] == [("Sunny", 1)]
    assert all(s["numRowsTotal"] <= 2 for s in query.lastProgress["stateOperators"])


def test_outputs_and_checkpoints_must_belong_together(spark):
    work = tempfile.mkdtemp()
    spark.range(3).write.parquet(f"{work}/batch")
    with pytest.raises(RuntimeError, match="another checkpoint or job"):
        guard_sink(spark, f"{work}/batch", f"{work}/new")
    spark.range(1).write.parquet(f"{work}/used/commits/0")
    with pytest.raises(RuntimeError, match="gone"):
        guard_sink(spark, f"{work}/missing", f"{work}/used")


def test_waiting_ends_after_the_given_seconds(spark):
    query = spark.readStream.format("rate").load().writeStream.format("noop").option(
        "checkpointLocation", tempfile.mkdtemp()).start()
    try:
        began = time.monotonic()
        with pytest.raises(TimeoutError):
            await_all(spark, [query], timeout_s=1)
        assert time.monotonic() - began < 8
    finally:
        query.stop()
