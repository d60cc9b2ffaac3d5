"""Checking the hand-kept series watchlist before it restricts the forecast input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.spec import UNASSIGNED


def validate_watchlist(watchlist: DataFrame, frameworks: DataFrame, customers: DataFrame) -> DataFrame:
    """Each watchlist row with a ``Reason`` it cannot be used, or NULL when it can.

    In order: ``null_key`` (either key NULL), ``unknown_category`` (not a framework
    category), ``unknown_sector`` (not a customer market sector nor Unassigned),
    ``repeat`` (an earlier entry, by AddedAt then AddedBy with NULL first, has the
    same pair). Text is compared exactly.
    """
    cats = frameworks.select(F.col("Category").alias("_cat")).where(F.col("_cat").isNotNull()).distinct()
    secs = (
        customers.select(F.col("MarketSector").alias("_sec")).where(F.col("_sec").isNotNull())
        .unionByName(watchlist.sparkSession.range(1).select(F.lit(UNASSIGNED).alias("_sec")))
        .distinct()
    )
    flagged = (
        watchlist.join(cats, F.col("Category") == F.col("_cat"), "left")
        .join(secs, F.col("MarketSector") == F.col("_sec"), "left")
    )
    order = Window.partitionBy("Category", "MarketSector").orderBy(
        F.col("AddedAt").asc_nulls_first(), F.col("AddedBy").asc_nulls_first()
    )
    reason = (
        F.when(F.col("Category").isNull() | F.col("MarketSector").isNull(), F.lit("null_key"))
        .when(F.col("_cat").isNull(), F.lit("unknown_category"))
        .when(F.col("_sec").isNull(), F.lit("unknown_sector"))
        .when(F.row_number().over(order) > 1, F.lit("repeat"))
    )
    return flagged.select("Category", "MarketSector", "AddedBy", "AddedAt", reason.alias("Reason"))


def usable_pairs(validated: DataFrame) -> DataFrame:
    """The distinct pairs that passed every check."""
    return validated.where(F.col("Reason").isNull()).select("Category", "MarketSector").distinct()
