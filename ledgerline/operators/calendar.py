"""Forecast calendars and bank-holiday indicators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import indicator_name, months_from_to
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec


def roll_to_month_start(d: Column) -> Column:
    """A first day stays; any other day rolls forward to the next month's first day."""
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def months_after(start: Column, months: Column | int) -> Column:
    """Array of ``months`` first days from ``start``; empty for a non-positive count."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.when(
        m > 0, F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.add_months(start, i))
    ).otherwise(F.array().cast("array<date>"))


def calendar_count(
    series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, months: int = 26, start: Column | _dt.date | str | None = None,
    default_start: Column | None = None,
) -> DataFrame:
    """``months`` months from ``start`` (a mid-month start rolls forward) for every series."""
    if start is None:
        s = default_start
    elif isinstance(start, Column):
        s = start
    else:
        s = F.lit(_dt.date.fromisoformat(str(start)[:10]))
    # The start is its own column: a subquery in it may not sit inside a lambda.
    with_start = series.withColumn("_start", roll_to_month_start(s))
    return with_start.select(*spec.keys, F.explode(months_after(F.col("_start"), months)).alias(spec.time))


def calendar_until(
    last_months: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, end: _dt.date | str | None = None, last_col: str = "_last"
) -> DataFrame:
    """Months after each series' last month through ``end``'s month (default: two years on)."""
    last = F.col(last_col)
    if end is None:
        e = F.add_months(last, 24)
    else:
        e = F.trunc(F.lit(_dt.date.fromisoformat(str(end)[:10])), "month")
    return last_months.select(*spec.keys, F.explode(months_from_to(F.add_months(last, 1), e)).alias(spec.time))


def holiday_indicators(holidays: DataFrame, names: list[str]) -> DataFrame:
    """One row per holiday date with an ``is_<name>`` 0/1 column per holiday name.

    Names that give the same column name share it.
    """
    by_col: dict[str, list[str]] = {}
    for n in names:
        by_col.setdefault(indicator_name(n), []).append(n)
    cols = [
        F.max(F.when(F.col("HolidayName").isin(*ns), F.lit(1)).otherwise(F.lit(0))).alias(c)
        for c, ns in by_col.items()
    ]
    return holidays.groupBy(F.col("HolidayDate")).agg(*cols)


def holiday_names(holidays: DataFrame) -> list[str]:
    """Distinct holiday names, sorted; they become column names, so all of them are read."""
    rows = holidays.where(F.col("HolidayName").isNotNull()).select("HolidayName").distinct().collect()
    return sorted(r[0] for r in rows)


def add_holiday_features(
    rows: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, names: list[str] | None = None
) -> DataFrame:
    """Add an ``is_<name>`` column per holiday: 1 where the row's month date is that holiday.

    The indicator table has one row per holiday date; the planner broadcasts it
    when its measured size is under the broadcast threshold.
    """
    names = holiday_names(holidays) if names is None else names
    ind = holiday_indicators(holidays, names)
    joined = rows.join(ind, rows[spec.time] == ind["HolidayDate"], "left").drop("HolidayDate")
    marks = dict.fromkeys(indicator_name(n) for n in names)
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in marks})
