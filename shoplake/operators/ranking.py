"""Global ranking without funnelling all rows through one task.

A window with an ORDER BY but no PARTITION BY makes Spark move every row
into a single partition.  ``global_rank`` instead range-partitions the rows
by the ordering (a distributed sort), counts each range, and adds to each
row's position within its range the number of rows in all earlier ranges.
Only the per-range counts (one row per partition, a bounded size) are
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_work_dir


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be total).

    The range assignment is checkpointed to the shared work folder, so the
    counts and the positions are taken from the same partitioning even if an
    executor is lost and its work recomputed.
    """
    spark = df.sparkSession
    shared_work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_offset", "_local"))
