"""Event-time windows over camera sightings and weather readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.timeutil import MICROS_PER_MINUTE
from roadlake.operators.cleaning import TICK_KEY, clean_ticks

WINDOW_COLUMNS = ["camera_id", "window_start", "window_end", "sightings", "mean_speed",
                  "min_speed", "max_speed"]


def sightings_with_speed(traffic: DataFrame, vehicle: DataFrame, clean: bool = True) -> DataFrame:
    """Camera sightings (camera known) paired with the vehicle speed at the same tick.

    Both sides are de-duplicated inside a partitioning on the tick key that the join reuses.
    """
    prep = clean_ticks if clean else (lambda d: d)
    seen = traffic.where(F.col("camera_id").isNotNull())
    if clean:  # images only tell exact repeats apart, for which their hashes do
        seen = seen.withColumn("snapshot", F.xxhash64("snapshot"))
    t = prep(seen).select(*TICK_KEY, "camera_id")
    v = prep(vehicle).select(*TICK_KEY, "speed")
    return t.join(v, TICK_KEY).select("camera_id", "timestamp", "speed")


def speed_windows(sightings: DataFrame, size: str = "1 minute",
                  slide: str | None = None) -> DataFrame:
    """Per camera and event-time window: sightings and mean/min/max vehicle speed."""
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return (sightings.groupBy("camera_id", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("sightings"), F.avg("speed").alias("mean_speed"),
                 F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"))
            .select("camera_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "sightings", "mean_speed",
                    "min_speed", "max_speed"))


def congestion(windows: DataFrame, below: float = 60.0, min_sightings: int = 3) -> DataFrame:
    """Windows whose mean speed is below ``below`` with at least ``min_sightings``."""
    return windows.where((F.col("mean_speed") < below) & (F.col("sightings") >= min_sightings))


def congestion_episodes(windows: DataFrame, size_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Merge back-to-back congested windows of a camera into episodes (gaps and islands).

    Input is already aggregated (at most one row per camera and minute), so ordering it per
    camera is cheap at any input size.
    """
    w = Window.partitionBy("camera_id").orderBy("window_start")
    island = (F.unix_micros("window_start") / size_micros).cast("long") - F.row_number().over(w)
    return (windows.withColumn("__island", island)
            .groupBy("camera_id", "__island")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"), F.sum("sightings").alias("sightings"),
                 F.min("mean_speed").alias("min_mean_speed"))
            .drop("__island"))


def camera_speed_percentiles(sightings: DataFrame) -> DataFrame:
    """Exact p50 and p90 of vehicle speed per camera: the values at rank ceil(q * n).

    Equal speeds are counted first. Ranks are running totals over a camera's bands of one unit of
    speed and then within each band, so no task holds all speeds of a busy camera.
    """
    keys = ["camera_id", "band"]
    speeds = (sightings.groupBy("camera_id", "speed")
              .agg(F.count(F.lit(1)).alias("n"), F.count("speed").alias("known"))
              .withColumn("band", F.coalesce(F.floor(F.nanvl("speed", F.lit(1e18))), F.lit(0))))
    camera = Window.partitionBy("camera_id")
    bands = speeds.groupBy(*keys).agg(F.sum("known").alias("in_band")).select(
        *keys, F.sum("in_band").over(camera).alias("total"),
        (F.sum("in_band").over(camera.orderBy("band")) - F.col("in_band")).alias("below"))
    rank = F.col("below") + F.sum("known").over(Window.partitionBy(*keys).orderBy("speed"))
    ranked = speeds.join(bands, keys).withColumn("rank", rank)

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") >= F.expr(f"(total * {percent} + 99) div 100"), F.col("speed")))

    return ranked.groupBy("camera_id").agg(F.sum("n").alias("sightings"), percentile(50).alias("p50"),
                                           percentile(90).alias("p90"))


def approx_camera_speed_quantiles(sightings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90 per camera from a mergeable quantile summary (rank error <= n / accuracy)."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (sightings.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("sightings"), q.alias("__q"))
            .select("camera_id", "sightings", F.col("__q")[0].alias("p50_estimate"),
                    F.col("__q")[1].alias("p90_estimate")))


def weather_windows(weather: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per tumbling window and condition (as landed): readings, means and peaks."""
    return (weather.groupBy(F.window("timestamp", size).alias("w"), "weatherCondition")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("temperature").alias("mean_temperature"),
                 F.avg("humidity").alias("mean_humidity"),
                 F.avg("precipitation").alias("mean_precipitation"),
                 F.max("windSpeed").alias("max_wind_speed"),
                 F.max("airQualityIndex").alias("max_air_quality"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "weatherCondition", "readings", "mean_temperature", "mean_humidity",
                    "mean_precipitation", "max_wind_speed", "max_air_quality"))
