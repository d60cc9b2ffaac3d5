"""Table jobs over the spend tables: extracts, monthly panels, gap fills and active-series lists.

Each ``run_*`` function takes a session and the folder holding the tables and
returns a lazy DataFrame. Where a job's result can be stated in SQL, the
statement sits beside it as ``*_SQL``: it runs on any SQL engine that has the
tables as views under their own names, and the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import prepare as P
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_AS_OF, DEFAULT_SPEC, UNASSIGNED

SUBCATEGORY_KEYS = ("MarketSector", "SubCategory")
CATEGORY_KEYS = ("MarketSector", "Category")

# Monthly totals per non-NULL Category and MarketSector, NaN and NULL skipped.
TOTALS_CTE = """
totals AS (
  SELECT Category, MarketSector, SpendMonth,
         COALESCE(SUM(CASE WHEN isnan(EvidencedSpend) THEN NULL ELSE EvidencedSpend END), 0.0) AS v
  FROM transformed_spend
  WHERE Category IS NOT NULL AND MarketSector IS NOT NULL
  GROUP BY Category, MarketSector, SpendMonth
)"""

# The standard panel: totals zero-filled from each series' first month to the table's last month,
# with 1-based position i and length n per series.
PANEL_CTE = TOTALS_CTE + """,
firsts AS (SELECT Category, MarketSector, MIN(SpendMonth) AS f FROM totals GROUP BY Category, MarketSector),
grid AS (
  SELECT Category, MarketSector,
         CAST(unnest(generate_series(f, (SELECT MAX(SpendMonth) FROM transformed_spend), INTERVAL 1 MONTH)) AS DATE)
           AS SpendMonth
  FROM firsts
),
panel AS (
  SELECT g.Category, g.MarketSector, g.SpendMonth, COALESCE(t.v, 0.0) AS EvidencedSpend,
         CAST(row_number() OVER (PARTITION BY g.Category, g.MarketSector ORDER BY g.SpendMonth) AS INTEGER) AS i,
         CAST(count(*) OVER (PARTITION BY g.Category, g.MarketSector) AS INTEGER) AS n
  FROM grid g LEFT JOIN totals t USING (Category, MarketSector, SpendMonth)
)"""

# Facts on frameworks whose status is exactly Live or Expired - Data Still Received.
ACTIVE_CTE = """
active AS (
  SELECT * FROM spend_aggregated s
  WHERE s.FrameworkNumber IN (
    SELECT FrameworkNumber FROM framework_category_pillar
    WHERE Status IN ('Live', 'Expired - Data Still Received'))
),
active_sector AS (
  SELECT a.*, COALESCE(c.MarketSector, 'Unassigned') AS MarketSector
  FROM active a LEFT JOIN customers c ON a.CustomerURN = c.CustomerKey
)"""

# Fiscal yyyyMM (year from April) to the first day of the calendar month.
FISCAL_MONTH_SQL_EXPR = "CAST(make_date(FYMonthKey // 100, FYMonthKey % 100, 1) + INTERVAL 3 MONTH AS DATE)"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- monthly_spend

MONTHLY_SPEND_SQL = "WITH " + TOTALS_CTE + """
SELECT Category, MarketSector, SpendMonth, v AS EvidencedSpend FROM totals"""


def run_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per Category, MarketSector and month; rows with a NULL key dropped."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return P.monthly_totals(ts, DEFAULT_SPEC).select("Category", "MarketSector", "SpendMonth", "EvidencedSpend")


# ---------------------------------------------------------------- fill_missing_months

def _fill_sql(keys: tuple[str, str], null_cols: tuple[str, str]) -> str:
    k1, k2 = keys
    a, b = null_cols
    return f"""
WITH lm AS (SELECT MAX(SpendMonth) AS l FROM transformed_spend),
seen AS (SELECT DISTINCT {k1}, {k2}, SpendMonth FROM transformed_spend),
firsts AS (SELECT {k1}, {k2}, MIN(SpendMonth) AS f FROM transformed_spend GROUP BY {k1}, {k2}),
grid AS (
  SELECT {k1}, {k2}, CAST(unnest(generate_series(f, (SELECT l FROM lm), INTERVAL 1 MONTH)) AS DATE) AS SpendMonth
  FROM firsts
)
SELECT SpendMonth, MarketSector, Pillar, Category, SubCategory,
       CASE WHEN EvidencedSpend IS NULL OR isnan(EvidencedSpend) THEN 0.0 ELSE EvidencedSpend END AS EvidencedSpend
FROM transformed_spend
UNION ALL
SELECT g.SpendMonth, g.MarketSector, NULL AS Pillar, {'g.Category' if 'Category' in keys else 'NULL'} AS Category,
       {'g.SubCategory' if 'SubCategory' in keys else 'NULL'} AS SubCategory, 0.0 AS EvidencedSpend
FROM grid g
WHERE NOT EXISTS (
  SELECT 1 FROM seen s
  WHERE s.{k1} IS NOT DISTINCT FROM g.{k1} AND s.{k2} IS NOT DISTINCT FROM g.{k2} AND s.SpendMonth = g.SpendMonth)
"""


FILL_MISSING_MONTHS_SQL = _fill_sql(SUBCATEGORY_KEYS, ("Pillar", "Category"))


def run_fill_missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Zero rows for each empty month of each MarketSector and SubCategory series, to the last month."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return P.fill_missing_months(ts, "SpendMonth", "EvidencedSpend", SUBCATEGORY_KEYS)


GAP_FILL_BY_CATEGORY_SQL = _fill_sql(CATEGORY_KEYS, ("Pillar", "SubCategory"))


# ---------------------------------------------------------------- densify_to_cutoff

DENSIFY_TO_CUTOFF_SQL = "WITH " + TOTALS_CTE + """,
span AS (SELECT Category, MarketSector, MIN(SpendMonth) AS f,
                GREATEST(MAX(SpendMonth), DATE '2026-10-01') AS e FROM totals GROUP BY Category, MarketSector),
grid AS (SELECT Category, MarketSector, CAST(unnest(generate_series(f, e, INTERVAL 1 MONTH)) AS DATE) AS SpendMonth
         FROM span)
SELECT g.Category, g.MarketSector, g.SpendMonth, COALESCE(t.v, 0.0) AS EvidencedSpend
FROM grid g LEFT JOIN totals t USING (Category, MarketSector, SpendMonth)"""


def run_densify_to_cutoff(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One zero-filled row per series and month, to the later of its last month and the settled cutoff."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return P.densify_to_cutoff(ts, DEFAULT_SPEC, as_of)


# ---------------------------------------------------------------- restrict_to_series

RESTRICT_TO_SERIES_SQL = """
SELECT t.* FROM transformed_spend t
WHERE EXISTS (SELECT 1 FROM series_watchlist w WHERE w.Category = t.Category AND w.MarketSector = t.MarketSector)"""


def run_restrict_to_series(spark: SparkSession, root: str) -> DataFrame:
    """Transformed spend rows of the series on the watchlist."""
    ts, wl = _tables(spark, root, "transformed_spend", "series_watchlist")
    return P.restrict_to_series(ts, wl.select("Category", "MarketSector"))


# ---------------------------------------------------------------- filter_series

FILTER_SERIES_SQL = """
WITH c AS (SELECT Category FROM transformed_spend WHERE Category IS NOT NULL
           GROUP BY Category ORDER BY count(*) DESC, Category LIMIT 1),
     s AS (SELECT MarketSector FROM transformed_spend WHERE MarketSector IS NOT NULL
           GROUP BY MarketSector ORDER BY count(*) DESC, MarketSector LIMIT 1)
SELECT t.* FROM transformed_spend t
WHERE t.Category = (SELECT Category FROM c) AND t.MarketSector = (SELECT MarketSector FROM s)"""


def most_frequent(df: DataFrame, column: str) -> str | None:
    """The most frequent non-NULL value of a column (ties: the smaller value); a one-row lookup."""
    row = (
        df.where(F.col(column).isNotNull()).groupBy(column).count()
        .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect()
    )
    return row[0][0] if row else None


def run_filter_series(
    spark: SparkSession, root: str, category: str | None = None, sector: str | None = None
) -> DataFrame:
    """Transformed spend of one category, one sector or both; all rows when neither is given."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return P.filter_series(ts, category, sector)


def run_filter_most_frequent_series(spark: SparkSession, root: str) -> DataFrame:
    """Transformed spend of the category and the sector that have the most rows."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return run_filter_series(spark, root, most_frequent(ts, "Category"), most_frequent(ts, "MarketSector"))


# ---------------------------------------------------------------- fiscal_to_calendar, settled_months

FISCAL_TO_CALENDAR_SQL = f"SELECT FYMonthKey, {FISCAL_MONTH_SQL_EXPR} AS SpendMonth FROM spend_aggregated"


def run_fiscal_to_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's fiscal month key with the first day of its calendar month."""
    (facts,) = _tables(spark, root, "spend_aggregated")
    return P.fiscal_to_calendar(facts.select("FYMonthKey"))


SETTLED_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT {FISCAL_MONTH_SQL_EXPR} AS SpendMonth, FYMonthKey, CustomerURN, FrameworkNumber, Category, EvidencedSpend
  FROM spend_aggregated)
WHERE SpendMonth <= DATE '2026-10-01'"""


def run_settled_months(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Facts whose month began at least two months before the run date."""
    (facts,) = _tables(spark, root, "spend_aggregated")
    cols = ["FYMonthKey", "CustomerURN", "FrameworkNumber", "Category", "EvidencedSpend"]
    return P.settled_months(facts.select(*cols), as_of).select("SpendMonth", *cols)


# ---------------------------------------------------------------- active_spend, enrich_spend

ACTIVE_SPEND_SQL = "WITH " + ACTIVE_CTE + """
SELECT FYMonthKey, CustomerURN, Category, FrameworkNumber, EvidencedSpend, SpendType FROM active"""


def run_active_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend facts on frameworks whose status is Live or Expired - Data Still Received."""
    facts, fw = _tables(spark, root, "spend_aggregated", "framework_category_pillar")
    cols = ["FYMonthKey", "CustomerURN", "Category", "FrameworkNumber", "EvidencedSpend", "SpendType"]
    return P.active_spend(facts.select(*cols), fw).select(*cols)


ENRICH_SPEND_SQL = f"""
WITH s AS (SELECT {FISCAL_MONTH_SQL_EXPR} AS SpendMonth, * FROM spend_aggregated)
SELECT s.SpendMonth, s.FYMonthKey, s.CustomerURN, s.CustomerName, s.Pillar, s.Category, s.SubCategory,
       s.FrameworkNumber, s.FrameworkKey, s.MonthName, s.FinancialMonth, s.FinancialYear, s.EvidencedSpend,
       s.Quantity, s.CommissionRate, s.CommissionValue, s.CountOfTransactions, s.SpendType,
       s.Sector AS spend_Sector, s."Group" AS spend_Group, c.Status AS CustomerStatus,
       c."Group" AS customer_Group, c.Sector AS customer_Sector,
       COALESCE(c.MarketSector, 'Unassigned') AS MarketSector
FROM s JOIN framework_category_pillar f ON s.FrameworkNumber = f.FrameworkNumber
LEFT JOIN customers c ON s.CustomerURN = c.CustomerKey
WHERE s.SpendMonth <= DATE '2026-10-01'"""


def run_enrich_spend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled facts with calendar month, joined to frameworks of any status and to customer attributes."""
    facts, fw, cust = _tables(spark, root, "spend_aggregated", "framework_category_pillar", "customers")
    return P.enrich_spend(facts, fw, cust, as_of)


UNASSIGNED_EXTRACT_SQL = f"SELECT * FROM ({ENRICH_SPEND_SQL}) WHERE MarketSector = 'Unassigned'"


def run_analyst_extract(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, category: str | None = None, sector: str | None = None
) -> DataFrame:
    """The enriched extract of one category, one market sector or both; all of it when neither is given.

    Sectors are compared after missing ones became Unassigned, so that the extracts of all sectors add up to the whole.
    """
    return P.filter_series(run_enrich_spend(spark, root, as_of), category, sector)


def run_unassigned_extract(spark: SparkSession, root: str) -> DataFrame:
    """The enriched extract of spend whose customer is missing, unknown or without a sector."""
    return run_analyst_extract(spark, root, sector=UNASSIGNED)


SPEND_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {FISCAL_MONTH_SQL_EXPR} AS SpendMonth, * FROM spend_aggregated),
f AS (SELECT FrameworkNumber, bool_or(COALESCE(Status IN ('Live', 'Expired - Data Still Received'), FALSE)) AS active
      FROM framework_category_pillar GROUP BY FrameworkNumber)
SELECT FinancialYear, CASE WHEN f.FrameworkNumber IS NULL THEN 'unknown_framework' WHEN NOT active THEN 'inactive_framework'
            WHEN SpendMonth > DATE '2026-10-01' THEN 'unsettled' WHEN Category IS NULL THEN 'no_category'
            WHEN EvidencedSpend IS NULL THEN 'no_amount' ELSE 'forecast' END AS Outcome,
       count(*) AS RowCount, CAST(COALESCE(SUM(EvidencedSpend), 0) AS DECIMAL(28, 2)) AS Spend
FROM s LEFT JOIN f ON s.FrameworkNumber = f.FrameworkNumber GROUP BY ALL"""


def run_spend_reconciliation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per financial year, how much delivered spend reaches the forecast input, and what keeps the rest out of it."""
    facts, fw = _tables(spark, root, "spend_aggregated", "framework_category_pillar")
    return P.spend_outcomes(facts, fw, as_of)


# ---------------------------------------------------------------- active series and coverage

ACTIVE_SERIES_SQL = "WITH " + ACTIVE_CTE + """,
tot AS (SELECT Category, MarketSector, CAST(COALESCE(SUM(EvidencedSpend), 0) AS DECIMAL(28, 2)) AS Total
        FROM active_sector GROUP BY Category, MarketSector)
SELECT Category, MarketSector, Total,
       CAST(row_number() OVER (ORDER BY Total DESC, Category ASC NULLS LAST, MarketSector ASC NULLS LAST) AS INTEGER)
         AS Rank
FROM tot"""


def run_active_series(spark: SparkSession, root: str) -> DataFrame:
    """Category and MarketSector pairs with active spend, largest total first, with their rank."""
    facts, fw, cust = _tables(spark, root, "spend_aggregated", "framework_category_pillar", "customers")
    return P.active_series(facts, fw, cust).select("Category", "MarketSector", "Total", "Rank")


SERIES_COVERAGE_SQL = "WITH " + ACTIVE_CTE + f""",
cov AS (SELECT Category, MarketSector, CAST(COUNT(DISTINCT {FISCAL_MONTH_SQL_EXPR}) AS INTEGER) AS Months
        FROM active_sector WHERE {FISCAL_MONTH_SQL_EXPR} <= DATE '2026-10-01' GROUP BY Category, MarketSector)
SELECT Category, MarketSector, Months,
       CAST(row_number() OVER (ORDER BY Months DESC, Category ASC NULLS LAST, MarketSector ASC NULLS LAST) - 1
            AS INTEGER) AS Position
FROM cov"""


def run_series_coverage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct settled months of active spend per pair, most first, with a 0-based position."""
    facts, fw, cust = _tables(spark, root, "spend_aggregated", "framework_category_pillar", "customers")
    return P.series_coverage(facts, fw, cust, as_of).select("Category", "MarketSector", "Months", "Position")


ACTIVE_MONTHLY_PANEL_SQL = "WITH " + ACTIVE_CTE + f""",
tot AS (SELECT Category, MarketSector, {FISCAL_MONTH_SQL_EXPR} AS SpendMonth,
               CAST(COALESCE(SUM(EvidencedSpend), 0) AS DOUBLE) AS v
        FROM active_sector WHERE Category IS NOT NULL AND {FISCAL_MONTH_SQL_EXPR} <= DATE '2026-10-01'
        GROUP BY ALL),
firsts AS (SELECT Category, MarketSector, MIN(SpendMonth) AS f FROM tot GROUP BY ALL),
grid AS (SELECT Category, MarketSector,
                CAST(unnest(generate_series(f, DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS SpendMonth
         FROM firsts)
SELECT g.Category, g.MarketSector, g.SpendMonth, COALESCE(t.v, 0.0) AS EvidencedSpend
FROM grid g LEFT JOIN tot t USING (Category, MarketSector, SpendMonth)"""


def run_active_monthly_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled active spend per Category, MarketSector and month, zero-filled to the cutoff."""
    facts, fw, cust = _tables(spark, root, "spend_aggregated", "framework_category_pillar", "customers")
    return P.active_monthly_panel(facts, fw, cust, as_of)


# ---------------------------------------------------------------- watchlist

WATCHLIST_MONTHLY_PANEL_SQL = """
WITH kept AS (
  SELECT t.* FROM transformed_spend t
  WHERE EXISTS (SELECT 1 FROM series_watchlist w WHERE w.Category = t.Category AND w.MarketSector = t.MarketSector)),
tot AS (SELECT Category, MarketSector, SpendMonth,
               COALESCE(SUM(CASE WHEN isnan(EvidencedSpend) THEN NULL ELSE EvidencedSpend END), 0.0) AS v
        FROM kept GROUP BY ALL),
firsts AS (SELECT Category, MarketSector, MIN(SpendMonth) AS f FROM tot GROUP BY ALL),
grid AS (SELECT Category, MarketSector,
                CAST(unnest(generate_series(f, (SELECT MAX(SpendMonth) FROM kept), INTERVAL 1 MONTH)) AS DATE)
                  AS SpendMonth
         FROM firsts)
SELECT g.Category, g.MarketSector, g.SpendMonth, COALESCE(t.v, 0.0) AS EvidencedSpend
FROM grid g LEFT JOIN tot t USING (Category, MarketSector, SpendMonth)"""


def run_watchlist_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled monthly totals of the watchlist's series only."""
    ts, wl = _tables(spark, root, "transformed_spend", "series_watchlist")
    return P.watchlist_monthly_panel(ts, wl)


# ---------------------------------------------------------------- subcategory_gap_report

SUBCATEGORY_GAP_REPORT_SQL = """
WITH g AS (SELECT MarketSector, SubCategory, MIN(SpendMonth) AS First,
                  CAST(COUNT(DISTINCT SpendMonth) AS INTEGER) AS Present, COUNT(*) AS Rows
           FROM transformed_spend GROUP BY MarketSector, SubCategory)
SELECT MarketSector, SubCategory, First, Present,
       CAST(datediff('month', First, (SELECT MAX(SpendMonth) FROM transformed_spend)) + 1 - Present AS INTEGER)
         AS Added,
       Rows
FROM g"""


def run_subcategory_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per MarketSector and SubCategory: first month, months present, months the gap fill adds, rows."""
    (ts,) = _tables(spark, root, "transformed_spend")
    return P.gap_report(ts, "SpendMonth", SUBCATEGORY_KEYS).select(
        "MarketSector", "SubCategory", "First", "Present", "Added", "Rows"
    )
