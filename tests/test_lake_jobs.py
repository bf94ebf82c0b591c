"""Curation, merge, views, compaction and publishing: expected results and their laws."""

import json

import pytest
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.functions.codec import parse_payload
from roadlake.operators import curation
from roadlake.plans import lake
from roadlake.session import new_run_dir
from roadlake.sources.lake import SnapshotTable, compact
from roadlake.sources.tables import read_feed
from tests.compare import spark_rows

LAKE_JOBS = ["curate_vehicle", "curate_gps", "curate_traffic", "curate_weather",
             "curate_emergency", "merge_into_curated", "backfill_camera_ids"]


def _multiset(df):
    return sorted(map(repr, spark_rows(df)[1]))


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda f: f.name)
def test_curating_twice_changes_nothing(spark, data_root, feed):
    once = curation.curate(read_feed(spark, f"{data_root}/odd", feed), feed)
    assert _multiset(curation.curate(once, feed)) == _multiset(once)


def test_curation_ignores_file_order(spark, data_root):
    rows = read_feed(spark, f"{data_root}/odd", feeds.VEHICLE)
    a = curation.curate(rows, feeds.VEHICLE)
    b = curation.curate(rows.repartition(7).orderBy(F.rand(3)), feeds.VEHICLE)
    assert _multiset(a) == _multiset(b)


def test_curated_table_prunes_dates(spark, data_root):
    df = lake.curate_vehicle(spark, f"{data_root}/sf0.001")
    day = df.select(F.min("date")).first()[0]
    plan = df.where(F.col("date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_compaction_keeps_every_row(spark, data_root):
    rows = read_feed(spark, f"{data_root}/odd", feeds.VEHICLE)
    table = SnapshotTable(spark, new_run_dir(spark, "compact-test"))
    table.publish(rows.repartition(40), 0)
    version = compact(table, target_file_bytes=1 << 30)
    assert version == 1
    files = spark.read.parquet(table.version_path(1)).inputFiles()
    assert len(files) == 1
    assert _multiset(table.read()) == _multiset(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encoded_payload_parses_back(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    for feed in feeds.FEEDS:
        rows = read_feed(spark, root, feed)
        encoded = lake.publishing.encode_json(rows, feed)
        back = encoded.select(parse_payload(F.col("value"), feed.schema).alias("p")).select("p.*")
        cols = [c for c in feed.columns if c != "location"]
        assert _multiset(back.select(*cols)) == _multiset(rows.select(*cols)), feed.name


def test_encoded_location_is_a_number_pair(spark, data_root):
    root = f"{data_root}/odd"
    encoded = lake.encode_feed_json(spark, root).where(F.col("topic") == "vehical_data")
    for r in encoded.collect():
        payload = json.loads(r["value"])
        assert "location" not in payload or (
            isinstance(payload["location"], list) and len(payload["location"]) == 2)
        assert payload.get("timestamp") is None or len(payload["timestamp"]) == 26


def test_split_ticks_gives_five_messages_per_tick(spark, data_root):
    root = f"{data_root}/sf0.001"
    wide = lake.joins.join_feeds(*[read_feed(spark, root, f) for f in feeds.FEEDS])
    msgs = lake.split_ticks_to_feeds(spark, root)
    assert msgs.count() == 5 * wide.count()
    gps = [json.loads(r["value"]) for r in msgs.where("topic = 'gps_data'").collect()]
    assert all(p.get("vehicleType") is not None for p in gps)


def test_views_answer_sql(spark, data_root):
    out = {r["view_name"]: r["rows"] for r in lake.lake_sql_views(spark, f"{data_root}/sf0.001").collect()}
    assert set(out) == {f.table for f in feeds.FEEDS}
    assert spark.sql("SELECT count(*) FROM vehicle_readings").first()[0] == out["vehicle_readings"]


def test_snapshot_versions_are_written_once(spark, data_root):
    rows = read_feed(spark, f"{data_root}/sf0.001", feeds.GPS)
    table = SnapshotTable(spark, new_run_dir(spark, "snapshot-test"))
    first = table.publish(rows, 0)
    assert table.publish(rows.limit(1), 0) == first  # a replayed step adds nothing
    table.publish(rows.limit(5), 1)
    assert table.current_version() == 1 and table.read().count() == 5
    assert spark.read.parquet(table.version_path(0)).count() == rows.count()  # old stays


def test_readers_ignore_a_version_still_being_written(spark, data_root):
    rows = read_feed(spark, f"{data_root}/sf0.001", feeds.GPS)
    table = SnapshotTable(spark, new_run_dir(spark, "snapshot-partial"))
    table.publish(rows, 0)
    # A writer that has not committed yet: files present, no _SUCCESS marker.
    rows.limit(3).write.parquet(f"{table.path}/v=000000000001-inprogress")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{table.path}/v=000000000001-inprogress/_SUCCESS"), False)
    assert table.current_version() == 0
    assert table.read().count() == rows.count()
