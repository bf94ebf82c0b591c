"""Forecast when vehicles under way reach the destination, from how earlier trips went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions import geo
from roadlake.functions.timeutil import seconds_between, utc_date
from roadlake.operators.sequences import BUCKET, SEGMENT, resolve_sessions
from roadlake.operators.tracks import TRIP_GAP_MICROS, located, trip_segments


def trip_points(vehicle: DataFrame, route: geo.Route = geo.CORRIDOR, gap_micros: int = TRIP_GAP_MICROS) -> DataFrame:
    """Each point with its trip: trip_start, arrived_at (NULL if it never arrived) and seconds_left.

    ``is_latest_day`` tells the trips that start on the last UTC date on which any does.
    """
    points = trip_segments(located(vehicle), gap_micros)
    arrived = F.when(geo.has_arrived(F.col("lat"), F.col("lon"), route), F.col("timestamp"))
    parts = points.groupBy("device_id", BUCKET, SEGMENT).agg(F.min(arrived).alias("arrived"))
    parts = resolve_sessions(parts, ["device_id"], "trip_start")
    trips = parts.groupBy("device_id", "trip_start").agg(F.min("arrived").alias("arrived_at"))
    last_day = trips.select(F.max(utc_date("trip_start"))).scalar()
    of_part = parts.join(trips, ["device_id", "trip_start"]).select(
        F.col("device_id").alias("device"), F.col(BUCKET).alias("bucket"), F.col(SEGMENT).alias("segment"),
        "trip_start", "arrived_at")
    same = ((F.col("device_id") == F.col("device")) & (F.col(BUCKET) == F.col("bucket"))
            & F.col(SEGMENT).eqNullSafe(F.col("segment")))
    return points.join(of_part, same).select(
        "id", "device_id", "trip_start", "timestamp", "lat", "lon", "arrived_at",
        seconds_between("arrived_at", "timestamp").alias("seconds_left"),
        (utc_date("trip_start") == last_day).alias("is_latest_day"))


def _step(route: geo.Route) -> Column:
    """The route step of a position, within the route's ends, so a model has few rows."""
    return F.greatest(F.lit(0), F.least(F.lit(route.steps), geo.step(F.col("lat"), F.col("lon"), route)))


def learn_arrivals(points: DataFrame, route: geo.Route = geo.CORRIDOR) -> DataFrame:
    """Median seconds left per route step over trips that arrived; the row without a step is for all."""
    known = points.where(F.col("seconds_left") >= 0).select(_step(route).alias("step"), "seconds_left")
    return known.rollup("step").agg(F.percentile_approx("seconds_left", 0.5).alias("median_left")).where(
        "median_left is not null")


def forecast_arrivals(points: DataFrame, model: DataFrame, route: geo.Route = geo.CORRIDOR) -> DataFrame:
    """Add forecast_seconds: what the model has for the point's route step, else for all steps."""
    overall = model.where("step is null").select("median_left").scalar()
    by_step = F.broadcast(model.where("step is not null"))  # a row per route step at most
    return (points.withColumn("step", _step(route)).join(by_step, "step", "left")
            .withColumn("forecast_seconds", F.coalesce("median_left", overall)).drop("step", "median_left"))
