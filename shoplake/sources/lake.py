"""Reading and writing the lake's layers.

Layout under a lake root::

    raw/<stream>/date=<yyyy-MM-dd>/...   JSON Lines, as landed
    bronze/<stream>/date=<yyyy-MM-dd>/   JSON Lines, stamped
    silver/<table>/                      Parquet
    gold/<table>/                        Parquet

The bronze tables a silver job reads are Parquet tables named after their
stream (``order_events`` and so on) under a bronze root; they are always
read with the declared schema, never an inferred one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.schemas import BRONZE_TABLES, bronze_schema


def bronze_table_path(root: str, stream: str) -> str:
    return f"{root.rstrip('/')}/{BRONZE_TABLES[stream]}.parquet"


def read_bronze(spark: SparkSession, root: str, stream: str) -> DataFrame:
    """One stream's bronze table, read with its declared schema."""
    return spark.read.schema(bronze_schema(stream)).parquet(bronze_table_path(root, stream))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_json_recursive(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All JSON Lines files under a folder at any depth.

    With a schema nothing is inferred; ``date=`` folders do not become a
    column because recursive lookup disables partition discovery.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Each file read as one JSON document: an object or an array of objects."""
    return spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)


def scan_parquet_recursive(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All Parquet files under a folder at any depth; names of folders don't become columns."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def sink_json_by_date(df: DataFrame, path: str, date_col: str = "date", mode: str = "append") -> None:
    """Write gzipped JSON Lines partitioned by a date column, nulls written explicitly.

    The column names repeat in every line, so compressed files take a fraction of the space.
    Appending only adds files to the dates present in ``df``; other dates'
    folders are untouched.
    """
    (df.write.mode(mode).partitionBy(date_col)
     .option("ignoreNullFields", False).option("compression", "gzip")
     .json(path))


def sink_parquet_append(df: DataFrame, path: str) -> None:
    """Add rows to a Parquet table (new batches)."""
    df.write.mode("append").parquet(path)


def sink_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet table.  Never point this at a path the plan reads."""
    df.write.mode("overwrite").parquet(path)


def write_observed(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: Iterable[str] = ()) -> int:
    """Write a Parquet table and return its row count (read from the file footers)."""
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def register_layer(spark: SparkSession, root: str, tables: Iterable[str], fmt: str = "parquet") -> list[str]:
    """Make each table of a layer queryable by name in SQL (temp views)."""
    names = []
    for name in tables:
        reader = spark.read.format(fmt)
        reader.load(f"{root.rstrip('/')}/{name}").createOrReplaceTempView(name)
        names.append(name)
    return names
