"""Batch analytics over the landed feed tables (tracking, traffic, weather, incidents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake import feeds
from roadlake.operators import fleet, incidents, joins, shared_devices, tracks, windows
from roadlake.operators.cleaning import distinct_rows, drop_null
from roadlake.sources.tables import read_feed


def _feeds(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_feed(spark, root, f) for f in feeds.FEEDS]


def join_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Reassembled ticks: one wide row per device and time present in all five feeds."""
    return joins.join_feeds(*_feeds(spark, root))


def weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle reading with the device's latest weather within the previous 5 minutes."""
    # The as-of join removes exact repeats inside its own partitioning: no separate shuffle.
    v = drop_null(read_feed(spark, root, feeds.VEHICLE), "device_id", "timestamp")
    w = drop_null(read_feed(spark, root, feeds.WEATHER), "device_id", "timestamp")
    return joins.asof_weather(v, w, vehicle_cols=["id", "device_id", "timestamp", "speed"])


def latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Where each vehicle is now: last known position and speed."""
    return tracks.latest_position(read_feed(spark, root, feeds.VEHICLE))


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return windows.sightings_with_speed(read_feed(spark, root, feeds.TRAFFIC),
                                        read_feed(spark, root, feeds.VEHICLE))


def traffic_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sightings and vehicle speed statistics per camera and minute."""
    return windows.speed_windows(_sightings(spark, root), "1 minute")


def traffic_windows_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Sightings and speed statistics per camera over 1-minute windows every 30 seconds."""
    return windows.speed_windows(_sightings(spark, root), "1 minute", "30 seconds")


def congestion(spark: SparkSession, root: str) -> DataFrame:
    """Camera-minutes with mean speed below 60 and at least 3 sightings."""
    return windows.congestion(traffic_windows(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Back-to-back congested minutes of a camera merged into episodes."""
    return windows.congestion_episodes(congestion(spark, root))


def camera_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of vehicle speed per camera."""
    return windows.camera_speed_percentiles(_sightings(spark, root))


def approx_camera_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of speed per camera from a bounded-error summary."""
    return windows.approx_camera_speed_quantiles(_sightings(spark, root))


def weather_windows(spark: SparkSession, root: str) -> DataFrame:
    """Weather per 5-minute window and condition."""
    w = distinct_rows(drop_null(read_feed(spark, root, feeds.WEATHER), "timestamp"))
    return windows.weather_windows(w, "5 minutes")


def active_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Active incident reports of a real type, with coordinates."""
    return incidents.active_incidents(read_feed(spark, root, feeds.EMERGENCY))


def incidents_by_route_step(spark: SparkSession, root: str) -> DataFrame:
    """Active incidents per route step and type."""
    return incidents.incidents_by_route_step(read_feed(spark, root, feeds.EMERGENCY))


def incident_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily incident reports by type and status."""
    return incidents.incident_type_counts(read_feed(spark, root, feeds.EMERGENCY))


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips split at gaps over 5 minutes: start, end, points and distance."""
    return tracks.trip_summary(read_feed(spark, root, feeds.VEHICLE))


def trip_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per trip, when it first reached the destination and how long that took."""
    return tracks.trip_arrivals(read_feed(spark, root, feeds.VEHICLE))


def trip_weather_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per trip and weather condition, how many of its positions had that weather."""
    return tracks.trip_weather_exposure(read_feed(spark, root, feeds.VEHICLE),
                                        read_feed(spark, root, feeds.WEATHER))


def device_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings, first/last seen, mean speed and distance per vehicle."""
    return tracks.device_day_summary(read_feed(spark, root, feeds.VEHICLE))


def route_step_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Readings, vehicles and mean speed per route step."""
    return tracks.route_step_speeds(read_feed(spark, root, feeds.VEHICLE))


def route_progress(spark: SparkSession, root: str) -> DataFrame:
    """Every reading located along the corridor: progress, step and deviation."""
    return tracks.route_progress(read_feed(spark, root, feeds.VEHICLE))


def arrival_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readings at or past the destination."""
    return tracks.arrival_filter(read_feed(spark, root, feeds.VEHICLE))


def cut_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each device's readings before its first arrival."""
    return tracks.cut_at_arrival(read_feed(spark, root, feeds.VEHICLE))


def unpack_location(spark: SparkSession, root: str) -> DataFrame:
    """Location text unpacked to lat/lon and packed back."""
    return tracks.unpack_location(read_feed(spark, root, feeds.VEHICLE))


def fleet_composition(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles and readings per make, model, year and fuel type."""
    return fleet.fleet_composition(read_feed(spark, root, feeds.VEHICLE))


def conflicting_vehicle_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Device ids that report more than one vehicle description."""
    return fleet.conflicting_vehicle_attributes(read_feed(spark, root, feeds.VEHICLE))


def speed_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-sensor speed against GPS speed at the same tick, per device."""
    return joins.speed_source_agreement(read_feed(spark, root, feeds.VEHICLE),
                                        read_feed(spark, root, feeds.GPS))


def tick_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per device and hour, how many vehicle ticks have each other feed at the same time."""
    return joins.tick_completeness(*_feeds(spark, root))


def movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ticks, vehicles and mean speed by vehicle type and weather, with subtotals."""
    return fleet.movement_summary(join_feeds(spark, root))


def assign_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Content-derived UUID-shaped ids for vehicle readings."""
    from pyspark.sql import functions as F

    from roadlake.functions.ids import content_id
    v = read_feed(spark, root, feeds.VEHICLE)
    return v.select("id", "device_id", "timestamp",
                    content_id("vehicle", F.col("device_id"), F.col("timestamp")).alias("new_id"))


def incidents_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Active incidents per weather condition at the reporting device and incident type."""
    return incidents.incidents_by_weather(read_feed(spark, root, feeds.EMERGENCY),
                                          read_feed(spark, root, feeds.WEATHER))


def slow_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, runs of at least 3 consecutive readings below speed 40 (traffic jams)."""
    return tracks.slow_stretches(read_feed(spark, root, feeds.VEHICLE))


def track_pauses(spark: SparkSession, root: str) -> DataFrame:
    """Each silence of more than 5 minutes between a vehicle's consecutive readings."""
    return tracks.track_pauses(read_feed(spark, root, feeds.VEHICLE))


def vehicle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every description each device has reported, with the period it was valid."""
    return fleet.vehicle_history(read_feed(spark, root, feeds.VEHICLE))


def journey_report(spark: SparkSession, root: str) -> DataFrame:
    """One report per trip across all five feeds."""
    return tracks.journey_report(*_feeds(spark, root))


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle speeds within 5 km and 15 minutes of each active incident, before and after its report."""
    return incidents.incident_impact(read_feed(spark, root, feeds.EMERGENCY), read_feed(spark, root, feeds.VEHICLE))


def untangle_shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle reading with its track, so that units sharing a device id come apart."""
    return shared_devices.untangle_shared_devices(read_feed(spark, root, feeds.VEHICLE))


def merge_incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """The real incidents behind the reports, each with when, where and by how many it was reported."""
    return incidents.merge_incident_reports(read_feed(spark, root, feeds.EMERGENCY))


def camera_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Median time that vehicles take from one camera to the next, hour by hour."""
    return shared_devices.camera_travel_times(untangle_shared_devices(spark, root), read_feed(spark, root, feeds.TRAFFIC))
