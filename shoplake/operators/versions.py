"""Versioned history (slowly changing dimension, type 2) from an event log.

Each key's rows are ordered in time; a new version starts at the first row
and wherever the tracked attributes change (nulls compare equal).  Versions
carry validity periods that end where the next version begins.

The work has two steps.  First each key's rows of one day become runs of equal
attributes, so a key with a third of all rows is spread over its days.  Then
the runs, far fewer than the rows, are joined across days.  Runs can also be
stored: new rows change only the runs of their own days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_equal(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows (start, attributes, events) that follow each other with equal attributes; number the results from 1."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    # The first row has no predecessor, so the null-safe comparison is false.
    changed = ~F.col("attributes").eqNullSafe(F.lag("attributes").over(in_order))
    numbered = (rows.withColumn("changed", changed.cast("int"))
                .withColumn("run", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.any_value("attributes").alias("attributes"), F.sum("events").alias("events"))


def change_runs(df: DataFrame, key: str, order_by: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The runs of equal attributes of each key and day: key, day, run, start, attributes and events.

    ``order_by`` begins with the time of a row; ``start`` holds these columns of a run's first row.
    """
    rows = df.select(key, F.to_date(order_by[0]).alias("day"), F.struct(*order_by).alias("start"),
                     F.struct(*attrs).alias("attributes"), F.lit(1).cast("long").alias("events"))
    return _join_equal(rows, [key, "day"])


def versions_of_runs(runs: DataFrame, key: str) -> DataFrame:
    """Versions from runs: key, version, the attributes, valid_from, valid_to (null for the current one) and events."""
    time = runs.schema["start"].dataType.names[0]
    following = Window.partitionBy(key).orderBy("run")
    valid_from = F.col("start")[time]
    return _join_equal(runs.select(key, "start", "attributes", "events"), [key]).select(
        key, F.col("run").cast("int").alias("version"), "attributes.*", valid_from.alias("valid_from"),
        F.lead(valid_from).over(following).alias("valid_to"), "events")


def change_versions(df: DataFrame, key: str, order_by: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Collapse an event log, ordered ascending by ``order_by`` (its time first), into versions."""
    return versions_of_runs(change_runs(df, key, order_by, attrs), key)
