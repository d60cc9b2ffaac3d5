"""Parallel range reads from a SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` (a name or a parenthesised query), read in ``num_partitions`` parallel ranges.

    With a numeric ``partition_column`` and its bounds, each task reads one
    stride of values, so the read spreads over the cluster instead of one
    connection; filters and column choices of later steps are pushed into the
    generated statements.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lower_bound), upperBound=int(upper_bound),
        numPartitions=int(num_partitions), properties=props,
    )
