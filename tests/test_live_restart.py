"""Every live job continues from its folder: a second run adds what came since and repeats nothing."""

import tempfile

import pyarrow.parquet as pq
import pytest

from roadlake.plans import streams
from roadlake.sources.transport import ParquetTransport
from tests.compare import spark_rows

APPENDING = ["streaming_traffic_windows", "streaming_congestion", "streaming_weather_windows", "streaming_join_feeds",
             "streaming_cut_at_arrival", "streaming_trip_sessions", "streaming_dedup_feed", "streaming_active_incidents",
             "topic_replay", "quarantine_bad_messages"]
REPLACING = ["streaming_latest_position", "streaming_delivery_audit"]


def rows(df):
    return sorted(map(repr, spark_rows(df)[1]))


@pytest.mark.parametrize("name", APPENDING + REPLACING)
def test_second_run_continues(spark, data_root, name):
    work = tempfile.mkdtemp(prefix="live-")
    log = pq.read_table(f"{data_root}/sf0.001/feed_messages.parquet").sort_by("timestamp")
    half = log.num_rows // 2
    topics = tempfile.mkdtemp(prefix="topics-")
    run = streams.Live(ParquetTransport(topics), work)
    job = getattr(streams, name)
    pq.write_table(log.slice(0, half), f"{topics}/part-0.parquet")
    first = rows(job(spark, None, run=run))
    assert rows(job(spark, None, run=run)) == first  # nothing new
    pq.write_table(log.slice(half), f"{topics}/part-1.parquet")
    second = rows(job(spark, None, run=run))
    if name in REPLACING or name in ("topic_replay", "quarantine_bad_messages", "streaming_dedup_feed",
                                     "streaming_active_incidents"):
        assert len(second) == len(rows(job(spark, f"{data_root}/sf0.001")))
    if name in APPENDING:
        assert set(first) <= set(second) and len(second) >= len(first)
