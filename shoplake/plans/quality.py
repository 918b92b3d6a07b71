"""Data quality over the bronze tables: rejects, defect profiles, lateness, enum drift.

Every job here reads whole bronze tables and reduces them with grouped
aggregates, so the work grows with the data and stays partial-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import parse_event_time
from shoplake.plans.silver import checks_pass, rejected_rows
from shoplake.schemas import BRONZE_TABLES, ENUM_COLUMNS, ENUM_DOMAINS, SILVER_SPECS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rejected_events(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every bronze row a silver job drops, once per input row, with the reason."""
    return _union([rejected_rows(df, SILVER_SPECS[stream]) for stream, df in bronze.items()])


def data_quality_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """One row of defect counts per bronze table."""
    frames = []
    for stream, df in bronze.items():
        spec = SILVER_SPECS[stream]
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        t = F.col("event_time")
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("event_id").isNull(), 1)).alias("null_event_id"),
            F.countDistinct("event_id").alias("distinct_event_id"),
            # A struct is never null, so every row counts; null fields compare equal.
            F.countDistinct(whole_row).alias("_distinct_rows"),
            F.count(F.when(t.isNotNull() & parse_event_time(t).isNull(), 1)).alias("bad_event_time"),
            F.count(F.when(~checks_pass(spec), 1)).alias("failed_checks"),
        ).select(F.lit(BRONZE_TABLES[stream]).alias("table_name"), "rows", "null_event_id", "distinct_event_id",
                 (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"), "bad_event_time",
                 "failed_checks"))
    return _union(frames)


LATENESS_BUCKETS = [
    ("negative", None, 0),
    ("<1m", 0, 60),
    ("1m-1h", 60, 3600),
    ("1h-1d", 3600, 86400),
    ("1d-7d", 86400, 7 * 86400),
    (">=7d", 7 * 86400, None),
]


def late_arrival_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows per lateness bucket (bronze arrival minus event time), per table."""
    frames = []
    for stream, df in bronze.items():
        lateness_us = (F.unix_micros(parse_event_time("bronze_processed_time"))
                       - F.unix_micros(parse_event_time("event_time")))
        bucket = F.when(lateness_us.isNull(), F.lit("unknown"))
        for name, lo, hi in LATENESS_BUCKETS:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (lateness_us >= lo * 1_000_000)
            if hi is not None:
                cond = cond & (lateness_us < hi * 1_000_000)
            bucket = bucket.when(cond, F.lit(name))
        whole_seconds = F.when(lateness_us >= 0, F.floor(lateness_us / 1_000_000)) \
            .otherwise(F.ceil(lateness_us / 1_000_000))
        frames.append(df.select(bucket.alias("bucket"), whole_seconds.cast("long").alias("_secs"))
                      .groupBy("bucket")
                      .agg(F.count(F.lit(1)).alias("rows"), F.max("_secs").alias("max_lateness_seconds"))
                      .select(F.lit(BRONZE_TABLES[stream]).alias("table_name"), "bucket", "rows",
                              "max_lateness_seconds"))
    return _union(frames)


def enum_value_audit(bronze: dict[str, DataFrame]) -> DataFrame:
    """Non-null enum values outside their known domain, with row counts."""
    frames = []
    for stream, df in bronze.items():
        for column in ENUM_COLUMNS.get(stream, ()):
            domain = list(ENUM_DOMAINS[column])
            frames.append(df.filter(F.col(column).isNotNull() & ~F.col(column).isin(domain))
                          .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(BRONZE_TABLES[stream]).alias("table_name"),
                                  F.lit(column).alias("column_name"), "value", "rows"))
    return _union(frames)
