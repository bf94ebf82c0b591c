"""Lake jobs: curation, upserts, SQL views and publishing lake rows back to the topics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import feeds
from roadlake.feeds import Feed
from roadlake.operators import curation, forecast, joins, messages, publishing
from roadlake.session import new_run_dir, work_root
from roadlake.sources.lake import DatedTable, SnapshotTable
from roadlake.sources.tables import read_envelopes, read_feed, read_table
from roadlake.sources.transport import ParquetTransport


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the table's next version.

    A rerun supersedes the previous output instead of adding to it; readers of the table
    always see one complete version.
    """
    table = SnapshotTable(df.sparkSession, path)
    current = table.current_version()
    table.publish(df, 0 if current is None else current + 1, partition_by)
    return table.read().select(*df.columns)


def _curate(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    out = f"{work_root(spark)}/roadlake/curated/{feed.name}"  # a rerun replaces this table
    return write_table(curation.curate(read_feed(spark, root, feed), feed), out, ["date"])


def curate_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Curated vehicle table: complete rows, one per id, positions unpacked, by date."""
    return _curate(spark, root, feeds.VEHICLE)


def curate_gps(spark: SparkSession, root: str) -> DataFrame:
    """Curated gps table: complete rows, one per id, by date."""
    return _curate(spark, root, feeds.GPS)


def curate_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Curated traffic table: complete rows, one per id, by date."""
    return _curate(spark, root, feeds.TRAFFIC)


def curate_weather(spark: SparkSession, root: str) -> DataFrame:
    """Curated weather table: complete rows, one per id, positions unpacked, by date."""
    return _curate(spark, root, feeds.WEATHER)


def curate_emergency(spark: SparkSession, root: str) -> DataFrame:
    """Curated emergency table: complete rows, one per id, positions unpacked, by date."""
    return _curate(spark, root, feeds.EMERGENCY)


def curated_table(spark: SparkSession, place: str, feed: Feed) -> DatedTable:
    """The lasting curated table of a feed below ``place``."""
    types = {f.name: f.dataType for f in feed.schema.fields} | {"lat": T.DoubleType(), "lon": T.DoubleType(), "date": T.DateType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in curation.curated_columns(feed)])
    return DatedTable(spark, f"{place.rstrip('/')}/{feed.name}", schema)


def merge_into_curated(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the vehicle messages on the topic into the curated vehicle table by id."""
    table = curated_table(spark, new_run_dir(spark, "curated_vehicle"), feeds.VEHICLE)
    table.merge(curation.curate(read_feed(spark, root, feeds.VEHICLE), feeds.VEHICLE))
    table.merge(curation.curate_messages(read_envelopes(spark, root), feeds.VEHICLE))
    return table.read()


def curated_lake(spark: SparkSession, place: str) -> DataFrame:
    """All rows of the curated tables below ``place``, each with its feed's topic; NULL where a feed lacks a column."""
    parts = [curated_table(spark, place, feed).read().withColumn("topic", F.lit(feed.topic)) for feed in feeds.FEEDS]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    first = ["topic", "id", "device_id", "timestamp", "date", "lat", "lon"]
    return rows.select(*first, *dict.fromkeys(c for feed in feeds.FEEDS for c in curation.curated_columns(feed) if c not in first))


def maintain_curated_lake(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Load the landed tables into the curated ones below ``place``, then merge what the topics hold and what arrives.

    The tables last, so later runs only merge new messages (``curated_table`` and its ``merge``). The
    feeds don't depend on each other, so their merges share the cluster.
    """
    place = place or new_run_dir(spark, "curated_lake")

    def maintain(feed: Feed) -> None:
        table = curated_table(spark, place, feed)
        table.merge(curation.curate_landed(read_feed(spark, root, feed), feed))
        for messages_table in (feeds.ENVELOPES, feeds.ARRIVALS):
            table.merge(curation.curate_messages(read_table(spark, root, messages_table), feed))

    with ThreadPoolExecutor(len(feeds.FEEDS)) as pool:
        list(pool.map(maintain, feeds.FEEDS))
    return curated_lake(spark, place)


def backfill_camera_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the camera sightings anew with lost cameras filled in from the retained messages.

    The repaired table replaces the last one when its write commits; a failed repair leaves it.
    """
    repaired = messages.backfill_camera_ids(read_feed(spark, root, feeds.TRAFFIC), read_envelopes(spark, root))
    return write_table(repaired.select(*feeds.TRAFFIC.columns, "repaired"), f"{work_root(spark)}/roadlake/repaired/traffic")


def arrival_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seconds until vehicles under way on the latest day arrive, forecast from earlier days.

    The learned model is kept as a table in the shared folder for later forecasts.
    """
    points = forecast.trip_points(read_feed(spark, root, feeds.VEHICLE))
    model = write_table(forecast.learn_arrivals(points.where(~F.col("is_latest_day"))),
                        f"{work_root(spark)}/roadlake/models/arrivals")
    under_way = points.where(F.col("is_latest_day") & (F.col("arrived_at").isNull() | (F.col("seconds_left") > 0)))
    return forecast.forecast_arrivals(under_way, model).select(
        "id", "device_id", "trip_start", "timestamp", "seconds_left", "forecast_seconds")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose each landed feed table as a temporary view named after the table."""
    names = []
    for feed in feeds.FEEDS:
        read_feed(spark, root, feed).createOrReplaceTempView(feed.table)
        names.append(feed.table)
    return names


def lake_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the lake views and answer an ad-hoc question over them with SQL: per view,
    rows, devices and the time span covered."""
    names = register_views(spark, root)
    union = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS rows, count(DISTINCT device_id) AS devices, "
        f"min(timestamp) AS first_time, max(timestamp) AS last_time FROM {n}" for n in names)
    return spark.sql(union)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {f.name: read_feed(spark, root, f) for f in feeds.FEEDS}


def encode_feed_json(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row as the JSON payload its producer sends."""
    return publishing.encode_tables(_tables(spark, root))


def publish_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish every landed row to its feed topic as a keyed message; return what was sent."""
    messages = publishing.as_messages(publishing.encode_tables(_tables(spark, root)))
    transport = ParquetTransport(new_run_dir(spark, "topics"))
    transport.write(messages)
    return transport.read_batch(spark).select("topic", "key", "value")


def split_ticks_to_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Fan every reassembled tick out into its five feed messages."""
    wide = joins.join_feeds(*[read_feed(spark, root, f) for f in feeds.FEEDS])
    return publishing.split_ticks(wide)
