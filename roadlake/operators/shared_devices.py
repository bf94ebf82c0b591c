"""Tell apart the units that report under one device id, and time them from camera to camera.

Readings of a device that are close in time and space belong to one track, and so does whatever
they lead to, reading by reading. Most devices are one unit: each of their readings is close to the
one before, so whole runs of readings are known to be one track without comparing anything else.
Only runs that overlap, as units under a shared id make them, are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.location import with_lat_lon
from roadlake.functions.timeutil import MICROS_PER_SECOND, utc_hour
from roadlake.operators.cleaning import drop_null
from roadlake.operators.nearby import joined_nodes, near, place
from roadlake.operators.sequences import BUCKET, with_previous
from roadlake.sources.tables import stored


def runs_of_readings(vehicle: DataFrame, gap_micros: int, reach_km: float) -> DataFrame:
    """Distinct located readings with the run they belong to: each is close to the one before it."""
    rows = with_lat_lon(drop_null(vehicle, "id", "device_id", "timestamp")).where(F.col("lat").isNotNull())
    rows = rows.withColumn("at", place())
    order = ["timestamp", "id", "lat", "lon"]
    rows = with_previous(rows, ["device_id"], order, ["at"], dedupe=True)
    starts = F.when(F.col("prev_at").isNull() | ~near(F.col("prev_at"), F.col("at"), gap_micros, reach_km), F.struct("at.t", "id", "lat", "lon"))
    so_far = Window.partitionBy("device_id", BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(rows.withColumn("start", F.last(starts, ignorenulls=True).over(so_far))
                  .select("id", "device_id", "timestamp", "lat", "lon", "at", BUCKET, "start"))
    # A run that began in an earlier bucket is the last one that began before this bucket.
    earlier = Window.partitionBy("device_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("device_id", BUCKET).agg(F.max("start").alias("last"))
               .select("device_id", BUCKET, F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    run = F.to_json(F.struct("device_id", F.coalesce("start", "carried").alias("start")))
    return rows.join(carried, ["device_id", BUCKET]).select(
        "id", "device_id", "timestamp", "lat", "lon", "at", F.unhex(F.md5(run)).alias("run"))


def untangle_shared_devices(vehicle: DataFrame, gap_micros: int = 15 * MICROS_PER_SECOND,
                            reach_km: float = 5.0) -> DataFrame:
    """One row per located reading with its track: id, device_id, timestamp, lat, lon, track_id.

    Readings of one device are linked if they have the same id, or are at most ``gap`` and
    ``reach`` apart. A track is all that links join, and is named by its least id. Rows without id,
    device, time or readable location are left out; exact repeats count once.
    """
    rows = stored(runs_of_readings(vehicle, gap_micros, reach_km))
    repeated = rows.groupBy("device_id", "id").agg(F.min("run").alias("b"), F.max("run").alias("last")).where("b != last")
    same_id = rows.join(repeated, ["device_id", "id"]).where("run != b").select(F.col("run").alias("a"), "b")
    groups = joined_nodes(rows.withColumnRenamed("run", "node"), "device_id", gap_micros, reach_km, same_id)

    names = rows.groupBy("run").agg(F.min("id").alias("id")).join(groups.withColumnRenamed("node", "run"), "run", "left")
    names = names.withColumn("component", F.coalesce("component", "run"))
    tracks = names.groupBy("component").agg(F.min("id").alias("track_id"))
    return rows.join(names.select("run", "component").join(tracks, "component"), "run").select(
        "id", "device_id", "timestamp", "lat", "lon", "track_id")


def camera_travel_times(tracks: DataFrame, traffic: DataFrame) -> DataFrame:
    """How long vehicles take from one camera to the next, per pair of cameras and hour of departure.

    ``tracks`` has a row per reading (device_id, timestamp, track_id); a sighting belongs to the tracks
    that have a reading of its device at its time. Consecutive sightings by one camera are one passage.
    A leg lasts from the beginning of a passage to that of the track's next, so waiting in front of a
    camera counts. Medians are exact: equal times are counted before they are ranked.
    """
    keys, order = ["device_id", "track_id"], ["timestamp", "camera_id"]
    seen = traffic.where(F.col("camera_id").isNotNull()).select("device_id", *order)
    sightings = tracks.select(*keys, "timestamp").join(seen, ["device_id", "timestamp"]).select(*keys, *order)
    passages = with_previous(sightings, keys, order, ["camera_id"], dedupe=True).where(~F.col("prev_camera_id").eqNullSafe(F.col("camera_id")))
    legs = with_previous(passages.drop("prev_camera_id"), keys, order, order, prefix="from_", is_bucketed=True).where("from_camera_id IS NOT NULL")
    groups = ["from_camera", "to_camera", "hour_start"]
    counted = legs.groupBy(F.col("from_camera_id").alias("from_camera"), F.col("camera_id").alias("to_camera"),
                           utc_hour("from_timestamp").alias("hour_start"),
                           (F.unix_micros("timestamp") - F.unix_micros("from_timestamp")).alias("micros")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*groups).agg(F.sum("n").alias("legs"),
                                        (F.percentile("micros", 0.5, F.col("n")) / MICROS_PER_SECOND).alias("median_seconds"))
