"""Preparation operators: fiscal dates, cutoffs, active spend, joins, monthly totals and gap filling.

Everything here is declarative DataFrame code. Two shapes of a monthly series are used:

* the long panel, one row per series and month;
* the packed series, one row per series holding ``first_month`` and a dense,
  zero-filled ``values`` array in month order. Packing needs one aggregation by
  the series keys; a series holds at most one entry per calendar month, so no
  group grows with the fact rows. Unpacking keeps the hash partitioning on the
  keys, so later per-series windows need no further shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import (
    fiscal_key_to_month,
    month_index,
    month_to_fiscal_key,
    months_from_to,
    nan_to_null,
    settled_cutoff,
    value_without_nan,
)
from ledgerline.spec import ACTIVE_STATUSES, DEFAULT_AS_OF, DEFAULT_SPEC, UNASSIGNED, SeriesSpec

FIRST = "first_month"
VALUES = "values"
IDX = "idx"
N = "n"


# ---------------------------------------------------------------- fact-table steps

def fiscal_to_calendar(facts: DataFrame, key: str = "FYMonthKey", out: str = "SpendMonth") -> DataFrame:
    """Add the calendar month of each fact's fiscal month key (the year starts in April)."""
    return facts.withColumn(out, fiscal_key_to_month(F.col(key)))


def settled_months(
    facts: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF, key: str = "FYMonthKey", out: str = "SpendMonth"
) -> DataFrame:
    """Facts whose month began at least two months before ``as_of``, with their calendar month.

    The cutoff is turned into a fiscal key, so the predicate is on the stored
    column and reaches the Parquet scan.
    """
    limit = month_to_fiscal_key(settled_cutoff(as_of))
    return fiscal_to_calendar(facts.where(F.col(key) <= F.lit(limit)), key, out)


def active_frameworks(frameworks: DataFrame, statuses: tuple[str, ...] = ACTIVE_STATUSES) -> DataFrame:
    """Framework numbers whose status is exactly one of ``statuses``; NULL status is inactive."""
    return frameworks.where(F.col("Status").isin(*statuses)).select("FrameworkNumber")


def active_spend(facts: DataFrame, frameworks: DataFrame, statuses: tuple[str, ...] = ACTIVE_STATUSES) -> DataFrame:
    """Facts on an active framework. A semi join: a fact counts once however many rows match."""
    return facts.join(active_frameworks(frameworks, statuses), "FrameworkNumber", "left_semi")


def with_market_sector(
    facts: DataFrame, customers: DataFrame, urn: str = "CustomerURN", out: str = "MarketSector"
) -> DataFrame:
    """Left join each fact to every customer row with its key; no match or NULL sector is Unassigned."""
    cust = customers.select(F.col("CustomerKey").alias("_ck"), F.col("MarketSector").alias("_ms"))
    joined = facts.join(cust, F.col(urn) == F.col("_ck"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_ms"), F.lit(UNASSIGNED))).drop("_ck", "_ms")


FACT_COLUMNS = (
    "FYMonthKey", "CustomerURN", "CustomerName", "Pillar", "Category", "SubCategory", "FrameworkNumber",
    "FrameworkKey", "MonthName", "FinancialMonth", "FinancialYear", "EvidencedSpend", "Quantity",
    "CommissionRate", "CommissionValue", "CountOfTransactions", "SpendType",
)


def enrich_spend(
    facts: DataFrame, frameworks: DataFrame, customers: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Analysis extract: settled facts with calendar month, framework rows of any status, customer attributes.

    An inner join to frameworks repeats a fact once per matching framework row; a
    left join to customers repeats it once per customer row with its key.
    """
    settled = settled_months(facts, as_of)
    fw = frameworks.select("FrameworkNumber")
    with_fw = settled.join(fw, "FrameworkNumber", "inner")
    cust = customers.select(
        F.col("CustomerKey").alias("_ck"),
        F.col("Status").alias("CustomerStatus"),
        F.col("Group").alias("customer_Group"),
        F.col("Sector").alias("customer_Sector"),
        F.col("MarketSector").alias("_ms"),
    )
    joined = with_fw.join(cust, F.col("CustomerURN") == F.col("_ck"), "left")
    return joined.select(
        "SpendMonth",
        *FACT_COLUMNS,
        F.col("Sector").alias("spend_Sector"),
        F.col("Group").alias("spend_Group"),
        "CustomerStatus",
        "customer_Group",
        "customer_Sector",
        F.coalesce(F.col("_ms"), F.lit(UNASSIGNED)).alias("MarketSector"),
    )


def spend_outcomes(facts: DataFrame, frameworks: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows and spend per financial year and ``Outcome``: forecast, or the first thing that keeps a fact out of the forecast input.

    Facts are counted per framework, year and month before the join, so that a framework with many facts stays small.
    """
    active = F.max(F.coalesce(F.col("Status").isin(*ACTIVE_STATUSES), F.lit(False))).alias("_active")
    known = frameworks.groupBy("FrameworkNumber").agg(active)
    late = F.col("FYMonthKey") > F.lit(month_to_fiscal_key(settled_cutoff(as_of)))
    lack = F.when(late, F.lit("unsettled")).when(F.col("Category").isNull(), F.lit("no_category")).when(F.col("EvidencedSpend").isNull(), F.lit("no_amount"))
    counted = facts.groupBy("FrameworkNumber", "FinancialYear", lack.alias("_lack")).agg(F.count(F.lit(1)).alias("_n"), F.sum("EvidencedSpend").alias("_s"))
    outcome = F.when(F.col("_active").isNull(), F.lit("unknown_framework")).when(~F.col("_active"), F.lit("inactive_framework"))
    rows = counted.join(known, "FrameworkNumber", "left")
    return rows.groupBy("FinancialYear", F.coalesce(outcome, "_lack", F.lit("forecast")).alias("Outcome")).agg(
        F.sum("_n").alias("RowCount"), F.coalesce(F.sum("_s"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("Spend")
    )


def restrict_to_series(df: DataFrame, series: DataFrame, keys: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose key equals a row of ``series`` exactly; the list's columns are the keys.

    A semi join, so a pair listed twice does not repeat rows and NULL matches nothing.
    """
    keys = tuple(keys or series.columns)
    return df.join(series.select(*keys), list(keys), "left_semi").select(*df.columns)


def filter_series(df: DataFrame, category: str | None = None, sector: str | None = None) -> DataFrame:
    """Optional exact equality filters on Category and MarketSector (pushed to the scan)."""
    if category is not None:
        df = df.where(F.col("Category") == F.lit(category))
    if sector is not None:
        df = df.where(F.col("MarketSector") == F.lit(sector))
    return df


# ---------------------------------------------------------------- monthly series

def monthly_totals(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, drop_null_keys: bool = True) -> DataFrame:
    """Sum per series key and month; NaN and NULL are skipped and an all-missing group gives 0.

    The aggregation is partial on the map side, so a hot key sends one row per
    month and task through the shuffle, not its fact rows.
    """
    spec.check(df)
    if drop_null_keys:
        for k in spec.keys:
            df = df.where(F.col(k).isNotNull())
    amount = value_without_nan(df, spec.value).cast("double")
    return df.groupBy(*spec.keys, spec.time).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias(spec.value))


def table_last_month(df: DataFrame, time: str = "SpendMonth") -> Column:
    """The greatest month of a table as a scalar subquery, so the plan stays lazy."""
    return df.select(F.max(time)).scalar()


def pack_series(totals: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, end: Column | None = None) -> DataFrame:
    """One row per series: keys, ``first_month`` and a dense ``values`` array to ``end``.

    Months without a total are 0. ``end`` is a column expression that may use
    ``_last`` (the series' own last month); by default the series ends there.
    Assumes ``totals`` has at most one row per key and month.
    """
    g = totals.groupBy(*spec.keys).agg(
        F.min(spec.time).alias(FIRST),
        F.max(spec.time).alias("_last"),
        F.map_from_entries(F.collect_list(F.struct(F.col(spec.time), F.col(spec.value).cast("double")))).alias("_m"),
    )
    end_col = F.col("_last") if end is None else end
    # The length is its own column: a subquery in ``end`` may not sit inside a lambda.
    g = g.withColumn("_n", month_index(end_col, F.col(FIRST)) + 1)
    n = F.col("_n")
    values = F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.coalesce(F.element_at(F.col("_m"), F.add_months(F.col(FIRST), i)), F.lit(0.0)),
        ),
    ).otherwise(F.array().cast("array<double>"))
    return materialized(g.select(*spec.keys, FIRST, values.alias(VALUES)), spec.keys)


def materialized(df: DataFrame, pass_through: tuple[str, ...] | list[str]) -> DataFrame:
    """Compute every column except ``pass_through`` once per row, behind a one-row generator.

    The optimizer otherwise merges projections and copies an array expression
    into each later lambda that reads it, re-evaluating it per element. The key
    columns pass through unchanged, so the hash partitioning on them is kept.
    """
    others = [c for c in df.columns if c not in pass_through]
    if not others:
        return df
    return df.select(*pass_through, F.inline_outer(F.array(F.struct(*[F.col(c) for c in others]))))


def unpack_series(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long panel from packed series, with the row position ``idx`` (0-based) and length ``n``."""
    # The outer form keeps the optimizer from copying the array expression into an
    # inferred "non-empty" filter below this step; empty series are dropped after it.
    exploded = packed.select(
        *spec.keys, FIRST, *keep, F.size(VALUES).alias(N), F.posexplode_outer(VALUES).alias(IDX, spec.value)
    ).where(F.col(IDX).isNotNull())
    return exploded.select(
        *spec.keys,
        F.add_months(F.col(FIRST), F.col(IDX)).alias(spec.time),
        spec.value,
        IDX,
        N,
        *keep,
    )


def packed_panel(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, end: Column | None = None) -> DataFrame:
    """The standard monthly panel, packed: totals of non-NULL keys, zero-filled to the table's last month."""
    end = table_last_month(df, spec.time) if end is None else end
    return pack_series(monthly_totals(df, spec), spec, end)


def monthly_panel(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, with_position: bool = False) -> DataFrame:
    """The standard monthly panel in long form: one row per series and month.

    Monthly totals per non-NULL key, NaN and NULL skipped, then a 0 row for every
    empty month from the series' first month to the table's last month.
    """
    long = unpack_series(packed_panel(df, spec), spec)
    return long if with_position else long.drop(IDX, N)


def fill_missing_months(
    df: DataFrame,
    date_column: str = "SpendMonth",
    amount_column: str = "EvidencedSpend",
    keys: tuple[str, ...] = ("MarketSector", "Category"),
) -> DataFrame:
    """Add a zero row for each empty month of each key group, up to the table-wide last month.

    Every input row is kept, repeats included, with NULL and NaN amounts turned
    into 0. Keys are compared null-safely (grouping treats NULL as a value). Added
    rows carry the month, the keys and a 0 amount; other columns are NULL. The
    input's column order is kept. With no keys the table is one series.
    """
    last = table_last_month(df, date_column)
    amount_type = df.schema[amount_column].dataType
    seen = df.groupBy(*keys).agg(F.min(date_column).alias("_first"), F.collect_set(date_column).alias("_seen"))
    added = seen.select(*keys, "_seen", F.explode(months_from_to(F.col("_first"), last)).alias(date_column)).where(
        ~F.array_contains(F.col("_seen"), F.col(date_column))
    )
    out_cols = []
    for field in df.schema.fields:
        if field.name in keys or field.name == date_column:
            out_cols.append(F.col(field.name))
        elif field.name == amount_column:
            out_cols.append(F.lit(0).cast(amount_type).alias(field.name))
        else:
            out_cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    filled = added.select(*out_cols)
    kept = df.withColumn(
        amount_column, F.coalesce(nan_to_null(F.col(amount_column), amount_type), F.lit(0).cast(amount_type))
    )
    return kept.unionByName(filled)


def densify_to_cutoff(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One zero-filled row per series and month, to the later of its last month and the cutoff.

    Months after the cutoff are kept when present.
    """
    cutoff = F.lit(settled_cutoff(as_of))
    packed = pack_series(monthly_totals(df, spec), spec, F.greatest(F.col("_last"), cutoff))
    return unpack_series(packed, spec).drop(IDX, N)


def active_monthly_panel(
    facts: DataFrame, frameworks: DataFrame, customers: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast input from the star schema: settled active spend per Category, MarketSector and month.

    Facts are summed per category, customer and fiscal month before the customer
    join, so the join and its shuffle see aggregated rows; each customer copy then
    adds that sum once, as a fact-level join would. Zero-filled to the cutoff.
    """
    cutoff = settled_cutoff(as_of)
    act = active_spend(facts, frameworks).where(F.col("Category").isNotNull())
    act = act.where(F.col("FYMonthKey") <= F.lit(month_to_fiscal_key(cutoff)))
    per_customer = act.groupBy("Category", "CustomerURN", "FYMonthKey").agg(
        F.sum("EvidencedSpend").alias("_s")
    )
    joined = with_market_sector(per_customer, customers)
    totals = (
        joined.withColumn("SpendMonth", fiscal_key_to_month(F.col("FYMonthKey")))
        .groupBy("Category", "MarketSector", "SpendMonth")
        .agg(F.coalesce(F.sum("_s").cast("double"), F.lit(0.0)).alias("EvidencedSpend"))
    )
    spec = DEFAULT_SPEC
    packed = pack_series(totals, spec, F.lit(cutoff))
    return unpack_series(packed, spec).drop(IDX, N)


def watchlist_monthly_panel(spend: DataFrame, watchlist: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly totals of the watchlist's series, zero-filled to the last month of the kept rows."""
    kept = restrict_to_series(spend, watchlist.select(*spec.keys), spec.keys)
    last = table_last_month(kept, spec.time)
    return unpack_series(pack_series(monthly_totals(kept, spec), spec, last), spec).drop(IDX, N)


def gap_report(
    df: DataFrame, date_column: str = "SpendMonth", keys: tuple[str, ...] = ("MarketSector", "SubCategory")
) -> DataFrame:
    """Per key group (null-safe): first month, months present, months the gap fill adds, input rows."""
    last = table_last_month(df, date_column)
    g = df.groupBy(*keys).agg(
        F.min(date_column).alias("First"),
        F.countDistinct(date_column).cast("int").alias("Present"),
        F.count(F.lit(1)).alias("Rows"),
    )
    span = month_index(last, F.col("First")) + 1
    return g.select(*keys, "First", "Present", (span - F.col("Present")).cast("int").alias("Added"), "Rows")


def active_series(facts: DataFrame, frameworks: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (Category, MarketSector) with active spend, largest total first.

    Facts are summed per category and customer before the customer join. The
    ranked list has one row per category and sector pair, so its global order
    is computed over that small table, never over facts.
    """
    act = active_spend(facts, frameworks)
    per_customer = act.groupBy("Category", "CustomerURN").agg(F.sum("EvidencedSpend").alias("_s"))
    joined = with_market_sector(per_customer, customers)
    totals = joined.groupBy("Category", "MarketSector").agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("Total")
    )
    order = ranked_list_window(F.col("Total").desc(), F.col("Category").asc_nulls_last(), F.col("MarketSector").asc_nulls_last())
    return totals.withColumn("Rank", F.row_number().over(order).cast("int"))


def series_coverage(
    facts: DataFrame, frameworks: DataFrame, customers: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct settled months of active spend per (Category, MarketSector), most months first.

    ``Position`` (0-based) lets a caller pick one series by its place in the list.
    """
    act = settled_months(active_spend(facts, frameworks), as_of)
    per_customer = act.select("Category", "CustomerURN", "SpendMonth").distinct()
    joined = with_market_sector(per_customer, customers)
    cov = joined.groupBy("Category", "MarketSector").agg(F.countDistinct("SpendMonth").cast("int").alias("Months"))
    order = ranked_list_window(F.col("Months").desc(), F.col("Category").asc_nulls_last(), F.col("MarketSector").asc_nulls_last())
    return cov.withColumn("Position", (F.row_number().over(order) - 1).cast("int"))


def ranked_list_window(*cols: Column):
    """A whole-table ordering window, for small ranked lists only."""
    from pyspark.sql import Window

    return Window.orderBy(*cols)
