"""Corpus-wide statistics of n-grams for blocks of documents.

Counting every n-gram of a corpus by a plain aggregation ships one row per occurrence, and a join
back ships as many again. Here documents are dealt into blocks of a few megabytes. Each block asks
the owner of a key range for its distinct keys, packed as one binary value per block and range; the
owner answers with one packed value in the same order. A key that fills the corpus costs one entry
per block, so no key is hot. With larger executors, raise ``block_bytes`` to keep the packets large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_path

BLOCK_BYTES = 4 << 20
RANGE_KEYS = 3_000_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that lost executors
    cost no more than the step at hand."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_count(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    return max(1, -(-total_bytes // block_bytes))


def range_count(total_bytes: int) -> int:
    """Key ranges for about one key per six bytes of text."""
    return max(1, -(-total_bytes // (6 * RANGE_KEYS)))


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: high bytes that are all zero vanish when a shuffle is compressed."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as packed differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their counts."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys)).astype(np.uint32)


def split_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal key ranges starts in sorted keys, with the end as last entry."""
    step = (1 << 64) // ranges
    edges = np.array([i * step for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


def requests(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int, role: int = 0) -> pa.Table:
    """One row per key range that this block has keys in."""
    edges = split_ranges(keys, ranges)
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pa.table(
        {
            "part": pa.array([i for i, _, _ in spans], pa.int32()),
            "block": pa.array([block] * len(spans), pa.int64()),
            "role": pa.array([role] * len(spans), pa.int32()),
            "keys": pa.array([pack_keys(keys[a:b]) for _, a, b in spans], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for _, a, b in spans], pa.binary()),
        }
    )


REQUESTS = "part int, block long, role int, keys binary, counts binary"


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys asked of one range owner with their counts, and where each request ends."""
    keys = [unpack_keys(x.as_py()) for x in table["keys"]]
    counts = [unpack(x.as_py(), np.uint32) for x in table["counts"]]
    return np.concatenate(keys), np.concatenate(counts), np.cumsum([len(k) for k in keys])


def summed(order: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the counts of equal keys, given back to every entry."""
    totals = np.add.reduceat(counts[order].astype(np.int64), first)
    out = np.empty(len(order), np.uint32)
    out[order] = np.repeat(np.minimum(totals, np.iinfo(np.uint32).max), np.diff(first, append=len(order)))
    return out


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))


def replies(table: pa.Table, column: str = "counts") -> np.ndarray:
    """Answers to a block's request, in the order of its sorted distinct keys."""
    table = table.sort_by("part")
    return np.concatenate([np.zeros(0, np.uint32), *(unpack(x.as_py(), np.uint32) for x in table[column])])


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node with the smallest node it reaches.

    Every pass hangs a node's larger neighbours on its smallest one, then its smaller ones, which
    ends after a number of passes that grows with the logarithm of the longest chain. Neighbour
    minima are plain aggregates joined back, so a node with very many links is split like any
    skewed join. Returns node, component.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    now = materialize(now, "links")
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = now.groupBy("a").agg(F.min("b").alias("m"))
        now = now.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = materialize(now.select("e.a", "e.b").filter("a <> b").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
