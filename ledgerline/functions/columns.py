"""Column expressions shared by the operators; all of them stay in the JVM."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """NaN becomes NULL, so that sums skip it as pandas does. Other types pass through."""
    c = col_or_name(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def value_without_nan(df: DataFrame, name: str) -> Column:
    return nan_to_null(F.col(name), df.schema[name].dataType)


def fiscal_key_to_month(key: Column | str) -> Column:
    """Fiscal ``yyyyMM`` (year starting in April) to the first day of its calendar month.

    202201 is April 2022 and 202210 is January 2023. Keys whose month part is not
    1-12 give NULL.
    """
    k = col_or_name(key)
    mm = k % 100
    return F.when(
        mm.between(1, 12),
        F.add_months(F.make_date(F.floor(k / 100).cast("int"), mm.cast("int"), F.lit(1)), 3),
    )


def month_to_fiscal_key(month: _dt.date) -> int:
    """Inverse of :func:`fiscal_key_to_month` for a Python date (any day of the month)."""
    m = month.month - 3
    y = month.year
    if m <= 0:
        m += 12
        y -= 1
    return y * 100 + m


def to_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def add_months_py(d: _dt.date, n: int) -> _dt.date:
    """Whole-month step of a first-of-month date."""
    idx = d.year * 12 + (d.month - 1) + n
    return _dt.date(idx // 12, idx % 12 + 1, 1)


def month_start(d: _dt.date) -> _dt.date:
    return _dt.date(d.year, d.month, 1)


def settled_cutoff(as_of: str | _dt.date) -> _dt.date:
    """Last settled month: the first day of ``as_of``'s month less two months."""
    return add_months_py(month_start(to_date(as_of)), -2)


def months_from_to(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start`` to ``end`` inclusive; empty when end < start."""
    return F.when(
        end >= start, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def month_index(month: Column, origin: Column) -> Column:
    """Whole months from ``origin`` to ``month`` (both first days)."""
    return (
        (F.year(month) - F.year(origin)) * 12 + (F.month(month) - F.month(origin))
    ).cast("int")


_NON_LETTERS = re.compile(r"[^a-z]+")


def indicator_name(label: str, prefix: str = "is_") -> str:
    """Column name for a label: lower case, each run of non-letters one underscore, trimmed."""
    return prefix + _NON_LETTERS.sub("_", label.lower()).strip("_")
