"""Ordered per-device sequences without hot keys.

Per-device ordering (previous reading, trips split at gaps) is the natural window
``partitionBy(device_id)``, but one device id can carry a third of all rows and would then
be sorted by a single task. Here rows are hash-partitioned by (key, time bucket) instead,
so a hot device spreads over all its buckets, and every bucket is ordered on its own:

* ``with_previous``: the row before a bucket's first row is the last row of the nearest
  earlier non-empty bucket, read from a one-row-per-bucket summary.
* ``session_segments`` + ``resolve_sessions``: within a bucket, rows are cut into segments
  at session starts; the segment that continues a session from an earlier bucket finds its
  session from a small window over per-segment aggregates. The rows themselves are shuffled
  once and never joined back.

Exact repeats always fall in the same bucket, so de-duplication can run inside the same
partitioning instead of costing a shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.timeutil import MICROS_PER_MINUTE, bucket

BUCKET = "__bucket"
SEGMENT = "__segment"
# A bucket bounds the rows one window group holds for one device: even a device sending a
# third of a month-long 100 TB history puts well under a gigabyte in a one-minute bucket.
DEFAULT_BUCKET_MICROS = MICROS_PER_MINUTE


def bucketed(df: DataFrame, keys: list[str], ts: str = "timestamp",
             bucket_micros: int = DEFAULT_BUCKET_MICROS, dedupe: bool = False) -> DataFrame:
    """Rows with keys and time, hash-partitioned by (keys, time bucket); optionally exact
    repeats once.

    Rows without a key or a time have no place in an ordered sequence and are left out
    here, once for every branch; a filter that Spark inferred later on one branch only
    would otherwise keep the branches from sharing this shuffle.
    """
    present = F.col(ts).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    out = (df.where(present).withColumn(BUCKET, bucket(ts, bucket_micros))
           .repartition(*keys, BUCKET))
    return out.dropDuplicates() if dedupe else out


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  ts: str = "timestamp", bucket_micros: int = DEFAULT_BUCKET_MICROS,
                  prefix: str = "prev_", dedupe: bool = False, is_bucketed: bool = False,
                  among: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    "Previous" follows ``order`` (which must start with ``ts``; NULLs sort first) within
    ``keys``; with ``among``, it is the previous row meeting that condition, so rows that do
    not meet it need no filter (which would split the shared shuffle). The first row of each
    key has NULL ``prev_`` columns. The result keeps the (keys, bucket) partitioning and a
    ``__bucket`` column.
    """
    data = df if is_bucketed else bucketed(df, keys, ts, bucket_micros, dedupe)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*[F.col(c) for c in carry])
    if among is None:
        local = data.withColumn("__first", F.row_number().over(w) == 1)
        for c in carry:
            local = local.withColumn(prefix + c, F.lag(c).over(w))
        local = local.withColumn("__last", F.lead(F.lit(1)).over(w).isNull())
        ends = local.where("__last").select(*part, row.alias("__row"))
    else:
        wanted = F.when(among, row)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        local = (data.withColumn("__prev", F.last(wanted, ignorenulls=True).over(before))
                 .withColumn("__upto", F.last(wanted, ignorenulls=True).over(upto))
                 .withColumn("__last", F.lead(F.lit(1)).over(w).isNull()))
        ends = local.where("__last").select(*part, F.col("__upto").alias("__row"))

    # The last (wanted) row of every bucket, handed to the next buckets of the same key.
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = (F.lag("__row").over(wb) if among is None else
               F.last("__row", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    carry_in = ends.select(*part, carried.alias("__in"))

    out = local.join(carry_in, part, "left")
    for c in carry:
        if among is None:
            value = F.when(F.col("__first"), F.col(f"__in.{c}")).otherwise(F.col(prefix + c))
        else:
            value = F.when(F.col("__prev").isNull(), F.col(f"__in.{c}")).otherwise(F.col(f"__prev.{c}"))
        out = out.withColumn(prefix + c, value)
    return out.drop("__first", "__last", "__in", "__prev", "__upto")


def session_segments(df: DataFrame, keys: list[str], gap_micros: int, order: list[str],
                     carry: list[str], ts: str = "timestamp",
                     bucket_micros: int = DEFAULT_BUCKET_MICROS, dedupe: bool = False) -> DataFrame:
    """Rows with ``prev_<c>`` (for ``ts`` and ``carry``), ``is_session_start`` (the gap to
    the previous row is strictly over ``gap_micros``, or there is none) and ``__segment``:
    the start time of the session the row belongs to if that session began in the row's
    bucket, NULL if it continues from an earlier bucket.

    Aggregate per ``(*keys, __bucket, __segment)`` and pass the result to
    ``resolve_sessions``.
    """
    seq = with_previous(df, keys, order, list(dict.fromkeys([ts, *carry])), ts, bucket_micros,
                        dedupe=dedupe)
    prev_ts = F.col("prev_" + ts)
    starts = prev_ts.isNull() | ((F.unix_micros(ts) - F.unix_micros(prev_ts)) > gap_micros)
    seq = seq.withColumn("is_session_start", starts)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return seq.withColumn(SEGMENT, F.last(F.when(F.col("is_session_start"), F.col(ts)),
                                          ignorenulls=True).over(w))


def resolve_sessions(segments: DataFrame, keys: list[str],
                     session_col: str = "session_start") -> DataFrame:
    """Add the session start to per-segment aggregates (one or more rows per segment).

    Segments of a key in time order are: the continuation of an earlier session (NULL
    segment) first in each bucket, then those starting in the bucket. A continuation takes
    the latest session start before it. The input has a row per segment, so this window is
    small whatever the raw row count.
    """
    w = (Window.partitionBy(*keys).orderBy(BUCKET, F.col(SEGMENT).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    return segments.withColumn(session_col, F.last(SEGMENT, ignorenulls=True).over(w))
