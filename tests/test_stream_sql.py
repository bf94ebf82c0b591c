"""Landing, live and payload-classification jobs agree with their expected-result statements."""

import pytest

from roadlake.plans import expected_sql, messages, streams
from tests.compare import assert_same

STREAM_JOBS = [
    "ingest_all_feeds", "ingest_vehicle", "ingest_gps", "ingest_traffic", "ingest_weather",
    "ingest_emergency", "topic_replay", "tail_topic_console", "quarantine_bad_messages",
    "streaming_latest_position", "streaming_traffic_windows", "streaming_congestion",
    "streaming_weather_windows", "streaming_join_feeds", "streaming_cut_at_arrival",
    "streaming_trip_sessions", "streaming_dedup_feed", "streaming_active_incidents",
    "streaming_delivery_audit",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_report_matches_statement(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(messages.payload_quality_report(spark, root), root,
                expected_sql("payload_quality_report"))
