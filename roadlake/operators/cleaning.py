"""Input hygiene shared by the analytics: NULL keys and replayed (exactly repeated) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_KEY = ["device_id", "timestamp"]


def drop_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def distinct_rows(df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Exact repeats once.

    With ``cluster_by``, rows are hash-partitioned on those columns first; the
    de-duplication then runs inside that partitioning and a later join or aggregation on
    the same columns reuses it instead of shuffling again.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.dropDuplicates()


def shortened(df: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and a digest for the others that only tell rows apart.

    Rows are repeats of each other exactly if they were before, with fewer bytes to shuffle.
    Fractions stay as they are, since 0.0 and -0.0 are equal.
    """
    others = {c: kind for c, kind in df.dtypes if c not in used}
    fractions = [c for c, kind in others.items() if kind in ("float", "double")]
    rest = F.struct(*[F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in others.items() if c not in fractions])
    return df.select(*used, *fractions, F.unhex(F.md5(F.to_json(rest))).alias("rest"))


def clean_ticks(df: DataFrame) -> DataFrame:
    """Rows with a device and a time, exact repeats once, clustered on the tick key."""
    return distinct_rows(drop_null(df, *TICK_KEY), TICK_KEY)
