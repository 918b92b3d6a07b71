"""Row-level operators: deduplication, top-k and means.

All are thin, declarative DataFrame compositions so Catalyst can push
filters into the scan, prune columns and plan partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def keep_first(df: DataFrame, keys: Sequence[str], order: OrderSpec, rank_col: str = "_rank") -> DataFrame:
    """One row per key: the first row under ``order`` (null keys form one group).

    Planned as ``row_number() == 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it: every
    map task forwards at most one row per key, so a hot key (one third of
    the rows) costs no more shuffle than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def latest_order(time_col: str = "event_time", stamp_col: str = "bronze_processed_time",
                 id_col: str = "event_id") -> list[Column]:
    """Latest event time (nulls last), then latest bronze stamp, then greatest id."""
    return [F.col(time_col).desc_nulls_last(), F.col(stamp_col).desc_nulls_last(), F.col(id_col).desc_nulls_last()]


def top_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """Global top k, planned as ``TakeOrderedAndProject`` (no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, ranked 1..k.

    ``row_number() <= k`` becomes a partial ``WindowGroupLimit`` before the
    shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def mean(c: str | Column) -> Column:
    """Sum of non-null values divided by their count, as double; null if none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
