"""ledgerline: Spark-native analysis and forecasting of many monthly spend series at once.

Operators take and return Spark DataFrames. Relational steps (joins, sums, gap
filling, splits, error metrics) are plain DataFrame expressions that Catalyst
plans; model fitting runs as NumPy kernels on executors over packed series rows.
"""

from ledgerline.spec import SeriesSpec, DEFAULT_SPEC

__all__ = ["SeriesSpec", "DEFAULT_SPEC"]
