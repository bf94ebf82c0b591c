"""Results do not depend on how the input is split or how many shuffle partitions run."""

import pytest

from roadlake.plans import analytics
from tests.compare import spark_rows

JOBS = ["trip_summary", "trip_weather_exposure", "weather_asof", "device_day_summary",
        "cut_at_arrival", "join_feeds", "latest_position", "camera_speed_percentiles"]


def _multiset(df):
    """Rows as comparable text; floats to 10 significant digits, since the order in which a
    sum adds its terms follows the partitioning."""
    def norm(v):
        return f"{v:.10g}" if isinstance(v, float) else repr(v)
    return sorted("|".join(norm(v) for v in row) for row in spark_rows(df)[1])


@pytest.mark.parametrize("name", JOBS)
def test_same_result_when_fragmented(spark, data_root, name):
    root = f"{data_root}/odd"
    baseline = _multiset(getattr(analytics, name)(spark, root))
    key = "spark.sql.shuffle.partitions"
    prev = {k: spark.conf.get(k) for k in [key, "spark.sql.files.maxPartitionBytes",
                                           "spark.sql.files.openCostInBytes",
                                           "spark.sql.adaptive.coalescePartitions.enabled"]}
    try:
        spark.conf.set(key, "17")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        spark.conf.set("spark.sql.files.openCostInBytes", "1024")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert _multiset(getattr(analytics, name)(spark, root)) == baseline
    finally:
        for k, v in prev.items():
            spark.conf.set(k, v)
