"""Fleet make-up and vehicle identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.cleaning import distinct_rows, drop_null
from roadlake.operators.sequences import BUCKET, DEFAULT_BUCKET_MICROS, bucketed, with_previous

ATTRIBUTES = ["make", "model", "year", "fuelType"]


def fleet_composition(vehicle: DataFrame) -> DataFrame:
    """Per (make, model, year, fuelType) as landed: distinct devices and readings."""
    rows = distinct_rows(drop_null(vehicle, "device_id"))
    per_device = rows.groupBy(*ATTRIBUTES, "device_id").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("devices"),
                                                F.sum("n").alias("readings"))


def conflicting_vehicle_attributes(vehicle: DataFrame) -> DataFrame:
    """Device ids whose readings describe more than one vehicle."""
    any_attr = None
    for c in ATTRIBUTES:
        any_attr = F.col(c).isNotNull() if any_attr is None else any_attr | F.col(c).isNotNull()
    rows = drop_null(vehicle, "device_id").where(any_attr)
    # One row per (device, description) first; NULL attributes are values of their own.
    per_variant = rows.groupBy("device_id", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    return (per_variant.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("readings"))
            .where(F.col("variants") >= 2))


def movement_summary(wide_ticks: DataFrame) -> DataFrame:
    """Ticks, distinct vehicles and mean speed by vehicle type and weather, with subtotals.

    ``level`` is the grouping id: 0 for (type, condition), 1 per type, 3 for the total.
    Ticks are first reduced to one row per (type, condition, device), so the rollup's
    grouping sets (and its distinct vehicle count, since a device can appear under several
    types or conditions) expand that small table instead of every tick.
    """
    per_device = wide_ticks.groupBy("vehicleType", "weatherCondition", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("s"), F.count("speed").alias("c"))
    return (per_device.rollup("vehicleType", "weatherCondition")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("n").alias("ticks"),
                 F.countDistinct("device_id").alias("vehicles"),
                 F.try_divide(F.sum("s"), F.sum("c")).alias("mean_speed"))
            .select("vehicleType", "weatherCondition", "level", "ticks", "vehicles",
                    "mean_speed"))


def vehicle_history(vehicle: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Every description a device has reported, as numbered versions with their validity.

    Per device, in (timestamp, id, make, model, year, fuelType) order, a missing attribute takes
    the last known value before it, else the first one after it. Each change starts a version.
    A shared device id may change at every reading, so rows are only ordered within (device,
    time bucket); what crosses buckets comes from one summary row per bucket.
    """
    part = ["device_id", BUCKET]
    order = ["timestamp", "id", *ATTRIBUTES]
    rows = bucketed(vehicle, ["device_id"], bucket_micros=bucket_micros, dedupe=True).select(BUCKET, "device_id", *order)
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    buckets = Window.partitionBy("device_id").orderBy(BUCKET)
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    whole = buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # The first and last known value of each attribute in a bucket fill the gaps of others.
    known = {c: F.when(F.col(c).isNotNull(), F.struct(*order)) for c in ATTRIBUTES}
    ends = rows.groupBy(*part).agg(*[F.min(k)[c].alias(f"first_{c}") for c, k in known.items()],
                                   *[F.max(k)[c].alias(f"last_{c}") for c, k in known.items()])
    near = ends.select(*part, *[
        F.coalesce(F.last(f"last_{c}", ignorenulls=True).over(earlier),
                   F.first(f"first_{c}", ignorenulls=True).over(whole)).alias(f"near_{c}") for c in ATTRIBUTES])
    filled = rows.join(near, part).select(*part, *order, F.struct(*[
        F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"near_{c}")).alias(c)
        for c in ATTRIBUTES]).alias("described"))

    seq = with_previous(filled, ["device_id"], order, ["described"], is_bucketed=True)
    changed = ~F.col("described").eqNullSafe(F.col("prev_described"))
    seq = seq.withColumn("nth", F.sum(changed.cast("long")).over(upto))
    runs = seq.groupBy(*part, "nth").agg(F.max("described").alias("described"), F.min("timestamp").alias("start"),
                                         F.count(F.lit(1)).alias("n"))
    before = runs.groupBy(*part).agg(F.max("nth").alias("changes")).select(
        *part, F.coalesce(F.sum("changes").over(earlier), F.lit(0)).alias("before"))
    runs = runs.join(before, part).withColumn("version", F.col("before") + F.col("nth"))
    # A version ends where the next one starts, so each start is also handed to its predecessor.
    handed = F.when(F.col("nth") > 0, F.col("start"))
    both = runs.select("device_id", F.explode(F.array(
        F.struct("version", "described", "start", "n", F.lit(None).cast("timestamp").alias("end")),
        F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast(filled.schema["described"].dataType).alias("described"),
                 F.lit(None).cast("timestamp").alias("start"), F.lit(0).cast("long").alias("n"), handed.alias("end"))
    )).alias("r")).select("device_id", "r.*").where((F.col("n") > 0) | F.col("end").isNotNull())
    return (both.where("version > 0").groupBy("device_id", "version")
            .agg(F.max("described").alias("d"), F.min("start").alias("valid_from"), F.min("end").alias("valid_to"),
                 F.sum("n").alias("readings"))
            .select("device_id", "version", *[F.col(f"d.{c}").alias(c) for c in ATTRIBUTES],
                    "valid_from", "valid_to", "readings"))
