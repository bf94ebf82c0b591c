"""Live incident warnings against all pairs of messages, in one run and across restarts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.functions import geo
from roadlake.functions.codec import parse_feed
from roadlake.functions.location import with_lat_lon
from roadlake.plans import streams
from roadlake.session import new_run_dir
from roadlake.sources.tables import read_envelopes
from roadlake.sources.transport import ParquetTransport


def qualifying(envelopes):
    """For each incident, type and vehicle: the times at which it may be warned, and those of messages that came in time."""
    def rows(feed):
        parsed = with_lat_lon(parse_feed(envelopes, feed, keep=[F.col("timestamp").alias("arrived")]))
        located = parsed.where("device_id IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL")
        return located.withColumn("progress", geo.progress(F.col("lat"), F.col("lon"))).collect()

    def prompt(row):
        return row["arrived"] - row["timestamp"] <= dt.timedelta(minutes=2)

    times, surely = defaultdict(set), set()
    vehicles = rows(feeds.VEHICLE)
    for i in rows(feeds.EMERGENCY):
        if i["status"] == "Active" and i["type"] not in (None, "None") and i["id"] is not None:
            for v in vehicles:
                if (v["device_id"] != i["device_id"] and dt.timedelta(0) <= v["timestamp"] - i["timestamp"] <= dt.timedelta(minutes=30)
                        and 0 < i["progress"] - v["progress"] <= 0.1):
                    key = i["id"], i["type"], v["device_id"]
                    times[key].add(v["timestamp"])
                    if prompt(i) and prompt(v):
                        surely.add(key)
    return times, surely


def assert_warned_once(found, times, surely):
    warned = [(tuple(r)[:3], r["warned_at"]) for r in found.collect()]
    keys = {key for key, _ in warned}
    assert len(warned) == len(keys) and surely <= keys
    assert all(at in times[key] for key, at in warned)
    return keys


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run_warns_as_all_pairs_do(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    times, surely = qualifying(read_envelopes(spark, root))
    assert assert_warned_once(streams.streaming_incident_warnings(spark, root), times, surely) == set(times) != set()


def test_restarts_neither_lose_nor_repeat_warnings(spark, data_root):
    envelopes = read_envelopes(spark, f"{data_root}/odd")
    times, surely = qualifying(envelopes)
    topics, work = new_run_dir(spark, "warning-topics"), new_run_dir(spark, "warnings")
    cuts = [None, *envelopes.selectExpr("percentile(unix_micros(timestamp), array(0.3, 0.6))").first()[0], None]
    for start, end in zip(cuts, cuts[1:]):
        at = F.unix_micros("timestamp")
        part = envelopes.where((F.lit(start is None) | (at >= (start or 0))) & (F.lit(end is None) | (at < (end or 0))))
        part.coalesce(1).write.mode("append").parquet(topics)
        found = streams.streaming_incident_warnings(spark, None, streams.Live(ParquetTransport(topics), work))
    assert assert_warned_once(found, times, surely)
