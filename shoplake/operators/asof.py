"""As-of join: each row with the latest row of another table at or before its time.

Joining on the key alone and keeping the latest match would pair every order
of a customer with every earlier event.  Instead both tables are merged in time
order, and the latest event so far is carried along.  The merge runs per key and
time range, so a key with a third of all rows is spread over many tasks; one
summary row per key and range tells what the ranges before it carried over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                tie: Sequence[str] = (), match: str = "match", range_seconds: int = 3600) -> DataFrame:
    """``left`` with a column ``match``: the row of ``right`` with the same key that is latest at or before its time.

    Of several at that time, the one greatest in the columns ``tie`` matches, then in all others.  A row whose
    key or time is null, and one that nothing precedes, has a null match.
    """
    usable = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    found = F.struct(F.col(right_time).alias("_time"), *[F.col(c).alias(f"_{c}") for c in tie], F.struct(*right.columns).alias("row"))
    later = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_at"), found.alias("_found"))
    rows = (left.filter(usable).select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left"))
            .unionByName(later, allowMissingColumns=True)
            .withColumn("_range", F.floor(F.unix_micros("_at") / (range_seconds * 1_000_000))))
    # Rows at the same time are peers, so a match at the very time counts.
    so_far = Window.partitionBy("_key", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_key", "_range").agg(F.max("_found").alias("_last"))
               .select("_key", "_range", F.max("_last").over(earlier).alias("_carried")))
    matched = (rows.withColumn("_within", F.max("_found").over(so_far)).filter("_left is not null")
               .join(carried, ["_key", "_range"])
               .select("_left.*", F.coalesce("_within", "_carried")["row"].alias(match)))
    return matched.unionByName(left.filter(~usable), allowMissingColumns=True)
