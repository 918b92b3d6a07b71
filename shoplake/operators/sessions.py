"""Gap-based sessionization that stays parallel for very active keys.

A key's events (in time order) split into a new session wherever the gap to
the previous event exceeds ``gap_seconds``.  A plain window partitioned by
key would sort all of one key's events in one task, which fails when one
account makes a third of all events.  Instead the events are cut into time
buckets per key: gaps are found inside each (key, bucket) in parallel, and a
small summary table (one row per key and bucket) decides whether each
bucket's first event continues the previous bucket's session and how many
sessions started before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int = 1800,
                 bucket_seconds: int = 3600, tiebreak: Sequence[str] = (),
                 session_col: str = "session_number") -> DataFrame:
    """Number each row's session per ``key`` (1, 2, ... in time order).

    ``key`` and ``time_col`` must be non-null.  A gap of exactly
    ``gap_seconds`` stays in the session.
    """
    gap_us = gap_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_bucket", F.floor(t_us / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "_bucket").orderBy(F.col(time_col), *[F.col(c) for c in tiebreak])
    prev_us = F.lag(t_us).over(w)
    rows = (rows.withColumn("_local_start", F.when(prev_us.isNotNull() & (t_us - prev_us > gap_us), 1).otherwise(0))
            .withColumn("_local_starts", F.sum("_local_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    summary = rows.groupBy(key, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.sum("_local_start").alias("_starts"))
    sw = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag(F.unix_micros(F.col("_last"))).over(sw)
    first_starts = F.when(prev_last.isNull() | (F.unix_micros(F.col("_first")) - prev_last > gap_us), 1).otherwise(0)
    summary = (summary.withColumn("_first_starts", first_starts)
               .withColumn("_offset", F.coalesce(
                   F.sum(F.col("_first_starts") + F.col("_starts")).over(sw.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(key, "_bucket", "_first_starts", "_offset"))
    numbered = rows.join(summary, [key, "_bucket"])
    return (numbered.withColumn(session_col,
                                (F.col("_offset") + F.col("_first_starts") + F.col("_local_starts")).cast("int"))
            .drop("_bucket", "_local_start", "_local_starts", "_first_starts", "_offset"))
