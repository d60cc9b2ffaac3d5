"""Running a NumPy kernel over packed series on the executors.

A series job spreads packed rows (one per series, or per series and candidate)
over an explicit number of tasks, then calls the kernel once per row inside
``mapInPandas``. Inputs are a few hundred doubles per row, so the work is CPU,
not bytes: the task count follows the cluster's cores. A kernel error becomes a
row status for that series only.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import ensure_importable, model_partitions


def add_months(d: _dt.date, n: int) -> _dt.date:
    idx = d.year * 12 + d.month - 1 + int(n)
    return _dt.date(idx // 12, idx % 12 + 1, 1)


def _to_arrays(rec: dict) -> dict:
    for k, v in rec.items():
        if isinstance(v, (list, np.ndarray)) and (len(v) == 0 or not isinstance(v[0], str)):
            rec[k] = np.asarray(v, dtype=float)
    return rec


def spread_rows(
    df: DataFrame, n: int, cols: tuple[str, ...] | list[str], by_range: bool = False
) -> DataFrame:
    """``df`` over exactly ``n`` tasks, hash-spread on ``cols`` (round-robin without columns).

    The hash is taken of a new expression, not of the bare columns: packed rows
    usually come out of an aggregation already partitioned on the series keys,
    and Spark would drop a repartition on those same keys as redundant, after
    which adaptive execution merges the few small packed rows into one task.
    A shuffle to a fixed count is never merged, so the fits use every core.

    ``by_range`` range-partitions on ``cols`` instead, for a few distinct work
    units (such as candidate and bucket) that a hash would pile onto a few tasks.
    """
    if not cols:
        return df.repartition(n)
    if by_range:
        return df.repartitionByRange(n, *[F.col(c) for c in cols])
    return df.repartition(n, F.xxhash64(*[F.col(c) for c in cols]))


def spread_series(packed: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Packed rows over a few tasks per core: little data, but much arithmetic per row."""
    return spread_rows(packed, model_partitions(packed.sparkSession), list(keys))


def map_packed_batches(
    packed: DataFrame,
    spread: tuple[str, ...] | list[str],
    kernel: Callable[[list[dict]], Iterable[dict]],
    schema: T.StructType,
    partitions: int | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Call ``kernel(records)`` once per Arrow batch of packed rows; it yields output rows as dicts.

    Batching lets a kernel fit many problems of one shape together. Rows are
    hash-spread on ``spread`` over ``partitions`` tasks (default: a few per core).
    """
    spark = packed.sparkSession
    ensure_importable(spark)
    n = partitions or model_partitions(spark)
    spread_df = spread_rows(packed, n, list(spread), by_range)
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            out = list(kernel([_to_arrays(r) for r in pdf.to_dict("records")]))
            yield pd.DataFrame(out, columns=names) if out else pd.DataFrame({c: [] for c in names})

    return spread_df.mapInPandas(run, schema)


def map_packed(
    packed: DataFrame,
    keys: tuple[str, ...] | list[str],
    kernel: Callable[[dict], Iterable[dict]],
    schema: T.StructType,
    spread: tuple[str, ...] | list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``kernel(row)`` for every packed row; it yields output rows as dicts.

    ``row`` holds every input column; array columns arrive as NumPy arrays.
    """

    def per_batch(records):
        for rec in records:
            yield from kernel(rec)

    return map_packed_batches(packed, list(spread or keys), per_batch, schema, partitions)


def key_fields(packed: DataFrame, keys) -> list[T.StructField]:
    types = {f.name: f.dataType for f in packed.schema.fields}
    return [T.StructField(k, types.get(k, T.StringType())) for k in keys]
