"""The command line runs a job and lands the feeds from an envelope folder."""

import tempfile

from roadlake import __main__ as cli
from roadlake.plans import analytics


def test_run_writes_a_job_result(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = f"{tempfile.mkdtemp(prefix='cli-')}/trips"
    assert cli.main(["run", "trip_summary", "--root", root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == analytics.trip_summary(spark, root).count()


def test_land_available_now(spark, data_root):
    root = f"{data_root}/sf0.001"
    lake = tempfile.mkdtemp(prefix="cli-lake-")
    assert cli.main(["land", "--envelopes", root, "--glob", "feed_messages.parquet",
                     "--lake", lake, "--available-now", "--max-per-trigger", "1"]) == 0
    landed = spark.read.parquet(f"{lake}/data/gps_data").count()
    expected = spark.read.parquet(f"{root}/feed_messages.parquet").where("topic = 'gps_data'").count()
    assert landed == expected
