"""Sets of tables that change together: a new edition is written beside the old one, then named current.

Readers open the edition named last, so they see all of the old tables or all
of the new ones, wherever a run breaks off.  An edition that was never named is
overwritten by the next run.  Earlier editions stay until they are cleared away.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplake.session import path_exists
from shoplake.sources.lake import sink_parquet_append


def _current(spark: SparkSession, root: str) -> int:
    if not path_exists(spark, f"{root}/named"):
        return 0
    return spark.read.schema("edition INT").parquet(f"{root}/named").agg(F.coalesce(F.max("edition"), F.lit(0))).first()[0]


def current_edition(spark: SparkSession, root: str) -> str | None:
    """The folder of the current edition, or None before the first."""
    edition = _current(spark, root)
    return f"{root}/edition-{edition}" if edition else None


def next_edition(spark: SparkSession, root: str) -> str:
    """The folder to write the next edition to, in overwrite mode."""
    return f"{root}/edition-{_current(spark, root) + 1}"


def name_current(spark: SparkSession, root: str, folder: str) -> None:
    """Make a written edition the current one."""
    edition = int(folder.rsplit("-", 1)[1])
    sink_parquet_append(spark.createDataFrame([(edition,)], "edition INT").coalesce(1), f"{root}/named")
