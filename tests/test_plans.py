"""Plans read only what they need: columns are pruned and filters reach the Parquet scan."""

import re

from roadlake.plans import analytics, messages


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan parquet .*?ReadSchema: (struct<.*?>)(?:\n|$)", plan), plan


def test_envelope_jobs_prune_columns(spark, data_root):
    root = f"{data_root}/sf0.001"
    schemas, _ = _scans(messages.delivery_audit(spark, root))
    assert schemas == ["struct<topic:string,partition:int>"]
    schemas, plan = _scans(messages.recover_camera_id(spark, root))
    assert "EqualTo(topic,traffic_data)" in plan
    assert all("key:" not in s and "timestampType" not in s for s in schemas)
    schemas, _ = _scans(messages.hourly_feed_volume(spark, root))
    assert schemas and all("key:" not in s and "partition" not in s for s in schemas)


def test_lake_jobs_push_filters_and_prune(spark, data_root):
    root = f"{data_root}/sf0.001"
    schemas, plan = _scans(analytics.latest_position(spark, root))
    assert "PushedFilters: [IsNotNull(device_id), IsNotNull(timestamp)]" in plan
    assert schemas and all("make" not in s and "fuelType" not in s for s in schemas)
    schemas, plan = _scans(analytics.weather_windows(spark, root))
    assert "IsNotNull(timestamp)" in plan


def _large_input_plan(spark, job, root):
    """The physical plan as for large inputs: no broadcast, no run-time re-planning."""
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        return job(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_feed_join_shuffles_each_feed_once(spark, data_root):
    """De-duplication and the four joins share one hash partitioning per feed."""
    plan = _large_input_plan(spark, analytics.join_feeds, f"{data_root}/sf0.001")
    assert plan.count("Exchange ") == 5
    assert plan.count("SortMergeJoin") == 4


def test_asof_join_is_one_shuffle(spark, data_root):
    plan = _large_input_plan(spark, analytics.weather_asof, f"{data_root}/sf0.001")
    assert plan.count("Exchange ") == 1


def test_trips_read_and_shuffle_the_track_once(spark, data_root):
    """Bucket ends branch off the same shuffle, which Spark reuses instead of rescanning."""
    plan = _large_input_plan(spark, analytics.trip_summary, f"{data_root}/sf0.001")
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_daily_summary_reads_and_shuffles_once(spark, data_root):
    """Activity and distance come from one de-duplicated shuffle; bucket ends reuse it."""
    plan = _large_input_plan(spark, analytics.device_day_summary, f"{data_root}/sf0.001")
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_each_payload_is_parsed_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    for job in (messages.hourly_feed_volume, messages.late_message_report, messages.feed_watermarks):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__
