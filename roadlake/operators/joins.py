"""Feed joins on the tick key (device_id, timestamp) and the as-of weather join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.timeutil import MICROS_PER_MINUTE, bucket
from roadlake.operators.cleaning import TICK_KEY, clean_ticks

# Wide tick row: device_id, timestamp, then each feed's columns, clashing names renamed.
WIDE_TICK_COLUMNS = [
    "device_id", "timestamp", "vehicle_id", "gps_id", "traffic_id", "weather_id", "emergency_id",
    "location", "speed", "gps_speed", "vehicle_direction", "gps_direction", "make", "model",
    "year", "fuelType", "vehicleType", "camera_id", "snapshot", "weather_location",
    "temperature", "humidity", "windSpeed", "precipitation", "airQualityIndex",
    "weatherCondition", "incidentId", "type", "status", "emergency_location", "description",
]


def join_feeds(vehicle: DataFrame, gps: DataFrame, traffic: DataFrame, weather: DataFrame,
               emergency: DataFrame, clean: bool = True) -> DataFrame:
    """One wide row per tick present in all five feeds (every combination of matches).

    Each input is de-duplicated inside a hash partitioning on the tick key, so the four
    inner joins run as sort-merge joins with no further shuffle. The key includes the time,
    so even a device sending a third of all rows spreads over all partitions.
    """
    prep = clean_ticks if clean else (lambda d: d)
    v = prep(vehicle).select(*TICK_KEY, F.col("id").alias("vehicle_id"), "location", "speed",
                             F.col("direction").alias("vehicle_direction"), "make", "model",
                             "year", "fuelType")
    g = prep(gps).select(*TICK_KEY, F.col("id").alias("gps_id"), F.col("speed").alias("gps_speed"),
                         F.col("direction").alias("gps_direction"), "vehicleType")
    t = prep(traffic).select(*TICK_KEY, F.col("id").alias("traffic_id"), "camera_id", "snapshot")
    w = prep(weather).select(*TICK_KEY, F.col("id").alias("weather_id"),
                             F.col("location").alias("weather_location"), "temperature",
                             "humidity", "windSpeed", "precipitation", "airQualityIndex",
                             "weatherCondition")
    e = prep(emergency).select(*TICK_KEY, F.col("id").alias("emergency_id"), "incidentId",
                               F.col("location").alias("emergency_location"), "type", "status",
                               "description")
    return (v.join(g, TICK_KEY).join(t, TICK_KEY).join(w, TICK_KEY).join(e, TICK_KEY)
            .select(*WIDE_TICK_COLUMNS))


WEATHER_MEASURES = ["temperature", "humidity", "windSpeed", "precipitation", "airQualityIndex",
                    "weatherCondition"]


def asof_weather(vehicle: DataFrame, weather: DataFrame,
                 tolerance_micros: int = 5 * MICROS_PER_MINUTE,
                 vehicle_cols: list[str] | None = None,
                 bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Each vehicle row with the device's latest weather at or before it, within tolerance.

    Ties on time go to the greatest weather id (NULL ids lose), then to the greatest other
    weather columns in schema order.

    Spark has no as-of join, so both sides are unioned and ordered by time inside
    (device, time bucket) partitions; every weather row is also placed in each later bucket
    its tolerance window reaches, so each vehicle row sees all candidates within tolerance.
    A hot device is thus spread over its time buckets (narrow buckets bound a group's size
    at the price of a few weather copies), and union, de-duplication and window share one
    shuffle. Inputs must already be free of NULL device_id/timestamp; exact repeats count
    once. Returns the vehicle columns plus ``weather_id``, ``weather_time`` and the
    measures.
    """
    vehicle_cols = vehicle_cols or vehicle.columns
    vb = bucket("timestamp", bucket_micros)
    v_side = vehicle.select(
        "device_id", "timestamp", vb.alias("__b"), F.lit(1).alias("__kind"),
        F.struct(*[c for c in vehicle.columns if c not in TICK_KEY]).alias("__v"))
    w_struct = F.struct(*[c for c in weather.columns if c != "device_id"])
    w_side = weather.select(
        "device_id", "timestamp",
        F.explode(F.sequence(
            bucket("timestamp", bucket_micros),
            bucket(F.timestamp_micros(F.unix_micros("timestamp") + tolerance_micros),
                   bucket_micros))).alias("__b"),
        F.lit(0).alias("__kind"), w_struct.alias("__w"))
    v_side = v_side.withColumn("__w", F.lit(None).cast(w_side.schema["__w"].dataType))
    w_side = w_side.withColumn("__v", F.lit(None).cast(v_side.schema["__v"].dataType))
    cols = ["device_id", "timestamp", "__b", "__kind", "__v", "__w"]
    both = (v_side.select(*cols).unionByName(w_side.select(*cols))
            .repartition("device_id", "__b").dropDuplicates())
    # Among weather rows at the same time the greatest id wins, then the greatest remaining
    # columns in schema order (the struct is ordered field by field, NULL lowest).
    order = Window.partitionBy("device_id", "__b").orderBy(
        "timestamp", "__kind", F.col("__w").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    matched = (both.withColumn("__m", F.last("__w", ignorenulls=True).over(order))
               .where(F.col("__kind") == 1))
    in_range = (F.unix_micros("__m.timestamp")
                >= F.unix_micros("timestamp") - F.lit(tolerance_micros))
    m = F.when(in_range, F.col("__m"))
    return matched.select(
        *[F.col(c if c in TICK_KEY else f"__v.{c}").alias(c) for c in vehicle_cols],
        m["id"].alias("weather_id"), m["timestamp"].alias("weather_time"),
        *[m[c].alias(c) for c in WEATHER_MEASURES])


def tick_completeness(vehicle: DataFrame, gps: DataFrame, traffic: DataFrame,
                      weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Per device and UTC hour: vehicle ticks, and how many also have each other feed.

    No joins: the five feeds' tick keys are unioned with a flag per feed and reduced per
    tick with map-side partial aggregation, then counted per hour.
    """
    from roadlake.functions.timeutil import utc_hour
    names = ["vehicle", "gps", "traffic", "weather", "emergency"]
    parts = []
    for i, df in enumerate([vehicle, gps, traffic, weather, emergency]):
        parts.append(df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
                     .select(*TICK_KEY, *[F.lit(j == i).alias(n) for j, n in enumerate(names)]))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    per_tick = keys.groupBy(*TICK_KEY).agg(*[F.max(n).alias(n) for n in names])
    return (per_tick.where("vehicle")
            .groupBy("device_id", utc_hour("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("vehicle_ticks"),
                 *[F.count(F.when(F.col(n), 1)).alias(f"{n}_matched") for n in names[1:]]))


def speed_source_agreement(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Per device: vehicle/gps speed pairs at the same tick and their absolute difference."""
    v = clean_ticks(vehicle).select(*TICK_KEY, F.col("speed").alias("v_speed"))
    g = clean_ticks(gps).select(*TICK_KEY, F.col("speed").alias("g_speed"))
    pairs = (v.join(g, TICK_KEY).where(F.col("v_speed").isNotNull() & F.col("g_speed").isNotNull())
             .withColumn("d", F.abs(F.col("v_speed") - F.col("g_speed"))))
    return pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("pairs"),
                                          F.avg("d").alias("mean_abs_diff"),
                                          F.max("d").alias("max_abs_diff"))
