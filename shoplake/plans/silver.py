"""Bronze to silver: validate, deduplicate per event, parse times, stamp.

One recipe serves all seven streams; each stream is a declarative
``SilverSpec``.  Validation runs before deduplication, so an invalid copy of
an event can never displace a valid one.  The surviving row per ``event_id``
is chosen deterministically: latest parsed event time (nulls last), then
latest bronze stamp text, then the row greatest in its other columns
compared left to right (nulls lowest).  The result therefore does not
depend on input order, partitioning or exact repeats.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from shoplake.functions.times import parse_date_or_time, parse_event_time
from shoplake.operators.rows import keep_first
from shoplake.schemas import CORRUPT, SILVER_SPECS, SilverSpec, bronze_schema

EVENT_TS = "_event_ts"


def checks_pass(spec: SilverSpec) -> Column:
    """The silver checks: required columns present, amount above zero."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    if spec.amount:
        cond = cond & F.coalesce(F.col(spec.amount) > 0, F.lit(False))
    return cond


def not_corrupt() -> Column:
    return F.col("processing_status").isNull() | (F.col("processing_status") != CORRUPT)


def survivor_order(columns: list[str]) -> list[Column]:
    """Ordering that puts the winning copy of an event first."""
    others = [c for c in columns if c not in ("event_id", "bronze_processed_time")]
    return [
        F.col(EVENT_TS).desc_nulls_last(),
        F.col("bronze_processed_time").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in others],
    ]


def silver_columns(spec: SilverSpec) -> list[Column]:
    """Output projection: input columns in order, times parsed, drops removed."""
    out = []
    for f in bronze_schema(spec.stream).fields:
        name = f.name
        if name in spec.dropped:
            continue
        if name == "event_time":
            out.append(F.col(EVENT_TS).alias("event_time"))
        elif name == "bronze_processed_time":
            out.append(parse_event_time(name).alias(name))
        elif name in spec.date_or_time:
            out.append(parse_date_or_time(name).alias(name))
        else:
            out.append(F.col(name))
    return out


def silver_schema(spec: SilverSpec) -> StructType:
    """The columns of a silver table, its run stamp included."""
    times = ("event_time", "bronze_processed_time", *spec.date_or_time)
    kept = [f for f in bronze_schema(spec.stream).fields if f.name not in spec.dropped]
    return StructType([StructField(f.name, TimestampType() if f.name in times else f.dataType) for f in kept]).add(
        "silver_processed_time", "timestamp")


def valid_events(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """The bronze rows that pass the silver checks."""
    return bronze.filter(not_corrupt() & checks_pass(spec))


def clean_events(bronze: DataFrame, spec: SilverSpec, now: datetime) -> DataFrame:
    """The silver table of one stream from its bronze rows."""
    columns = [f.name for f in bronze_schema(spec.stream).fields]
    valid = valid_events(bronze, spec).withColumn(EVENT_TS, parse_event_time("event_time"))
    kept = keep_first(valid, ["event_id"], survivor_order(columns))
    return kept.select(*silver_columns(spec), F.lit(now).cast("timestamp").alias("silver_processed_time"))


def silver_for(stream: str, bronze: DataFrame, now: datetime) -> DataFrame:
    return clean_events(bronze, SILVER_SPECS[stream], now)


def rejection_reason(spec: SilverSpec) -> Column:
    """Why a row fails the checks: first missing required column, else bad amount."""
    reason = F.when(~not_corrupt(), F.lit("corrupt"))
    for c in spec.required:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    if spec.amount:
        reason = reason.when(~(F.col(spec.amount) > 0) | F.col(spec.amount).isNull(), F.lit(f"bad_{spec.amount}"))
    return reason


def rejected_rows(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Every bronze row the silver job drops, once per input row, with the reason.

    Rows failing a check get its reason; rows passing the checks but losing
    the per-event choice are ``duplicate``.  Kept plus rejected equals read.
    """
    columns = [f.name for f in bronze_schema(spec.stream).fields]
    tagged = bronze.withColumn("_reason", rejection_reason(spec))
    failed = tagged.filter(F.col("_reason").isNotNull())
    passed = tagged.filter(F.col("_reason").isNull()).withColumn(EVENT_TS, parse_event_time("event_time"))
    w = Window.partitionBy("event_id").orderBy(*survivor_order(columns))
    losers = passed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") > 1) \
        .withColumn("_reason", F.lit("duplicate"))
    cols = [F.lit(spec.job).alias("source"), "event_id", "bronze_processed_time", F.col("_reason").alias("reason")]
    return failed.select(*cols).unionByName(losers.select(*cols))
