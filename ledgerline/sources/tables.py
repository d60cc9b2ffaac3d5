"""Named Parquet tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; filters and column choices of later steps reach this scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
