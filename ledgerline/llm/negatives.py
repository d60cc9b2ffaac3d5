"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

The search is a threshold join in the manner of L2AP (Anastasiu & Karypis 2014). Rows are dealt into blocks.
In each, the leading dimensions of a row stay out of the inverted index as long as their norm alone cannot
reach the threshold. Scores add up over the indexed dimensions, and a pair is given up if the norms of what
is left cannot lift it to the threshold; pairs that remain are scored exactly. An anchor starts with a
high threshold, which is lowered until its windows are full. This is done in one block first; its scores are
the thresholds for all others. Blocks then merge their few best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import materialize
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 50_000
BATCH = 256
STEP = 16
# Vectors of a squared length beyond this are left out, so that every score is a whole number in floating point too.
LARGEST = float(1 << 52)
# Beyond any score.
ANY = 1 << 62


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets)) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(column.flatten())
    return out


class _Index:
    """The rows of a block, prepared for searches at any threshold."""

    def __init__(self, rows: np.ndarray) -> None:
        # Small dimensions lead, as they can stay out of the index longest.
        self.order = np.argsort((rows.astype(float) ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order].astype(float)
        self.norms = self._leading(self.rows)

    @staticmethod
    def _leading(x: np.ndarray) -> np.ndarray:
        """Norm of the first 0, 1, … dimensions; a little too large, so that rounding drops no pair."""
        return np.sqrt(np.cumsum(np.pad(x, ((0, 0), (1, 0))) ** 2, axis=1)) * (1 + 1e-5)

    @staticmethod
    def _bounding(x: np.ndarray, norms: np.ndarray, start: int) -> np.ndarray:
        """Vectors whose products are no smaller than those of ``x``, with the dimensions before ``start`` given by their norm only.

        The last column makes up for rounding, which is in proportion to the whole norms.
        """
        return np.column_stack([x[:, start:], norms[:, start], 0.01 * norms[:, -1]]).astype(np.float32)

    def above(self, anchors: np.ndarray, floors: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all ``allowed`` pairs that reach their anchor's floor."""
        anchors = anchors[:, self.order].astype(float)
        norms = self._leading(anchors)
        level = np.min(floors / np.maximum(norms[:, -1], 1e-9))
        # The dimensions up to each step are in the index only for rows in which they can matter.
        ends = np.minimum(np.arange(0, anchors.shape[1], STEP) + STEP, anchors.shape[1])
        searched = (self.norms[:, -1] >= level) & allowed.any(axis=0)
        indexed_from = np.where(searched, STEP * (self.norms[:, ends] < level).sum(axis=1), -1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in np.unique(indexed_from[indexed_from >= 0]):
            own = np.flatnonzero(indexed_from == start)
            bounds = self._bounding(anchors, norms, start) @ self._bounding(self.rows[own], self.norms[own], start).T
            close = np.flatnonzero(bounds >= floors[:, None].astype(np.float32))
            for i in range(0, len(close), 50_000):
                a, r = np.divmod(close[i : i + 50_000], len(own))
                ok = allowed[a, own[r]]
                a, r = a[ok], own[r[ok]]
                scores = np.einsum("ij,ij->i", anchors[a], self.rows[r])
                reached = scores >= floors[a]
                found.append((a[reached], r[reached], scores[reached]))
        a, r, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return a, r, scores.astype(np.int64)


def _fill(index: _Index, ids: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int, raised: np.ndarray):
    """The ``wanted`` best rows of every window: anchor, window, row and score.

    ``low`` and ``high`` bound the scores of each anchor's windows, one column per window; an empty window has low above high.
    Where low is ``raised`` already, an anchor starts there.
    """
    tops = np.sqrt((anchors.astype(float) ** 2).sum(axis=1)) * index.norms[:, -1].max(initial=0)
    usable = low <= high
    bottom = np.where(usable, low, np.inf).min(axis=1)
    floors = np.where(raised, bottom, np.minimum(0.8 * tops, np.where(usable, high, -np.inf).max(axis=1)))
    todo, found = np.flatnonzero(usable.any(axis=1)), []
    while len(todo):
        floors[todo] = np.maximum(floors[todo], bottom[todo])
        a, r, score = index.above(anchors[todo], floors[todo], allowed[todo])
        order = np.lexsort((ids[r], -score, a))
        a, r, score = a[order], r[order], score[order]
        full, batch = np.ones(len(todo), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[todo[a], w]) & (score <= high[todo[a], w]))
            own = a[inside]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            best = inside[place < wanted]
            batch.append((todo[a[best]], np.full(len(best), w), r[best], score[best]))
            count = np.bincount(own, minlength=len(todo))
            full &= (count >= wanted) | (floors[todo] <= low[todo, w]) | ~usable[todo, w]
        found += [tuple(x[full[np.searchsorted(todo, b[0])]] for x in b) for b in batch]
        todo = todo[~full]
        # Below a tenth of the largest possible score, little would be pruned any more.
        floors[todo] = np.where(floors[todo] > 0.1 * tops[todo], 0.7 * floors[todo], bottom[todo])
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _searched(rows: pa.Table, anchors: pa.Table, same_label: bool, wanted: int) -> Iterator[tuple]:
    """Searches one block of rows. For each batch of anchors: the batch, its windows' low bounds and which exist, and anchor, window, id and score of what is found."""
    width = max(pc.max(pc.list_value_length(table["x"])).as_py() for table in (rows, anchors))
    x, ids, labels = _matrix(rows["x"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        # Of rows that repeat an id, the first by label and vector counts.
        order = np.lexsort((*x.T[::-1], labels, ids))
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        x, ids, labels = x[order], ids[order], labels[order]
    index = _Index(x)
    # Anchors of one label have the same rows to search.
    for part in anchors.sort_by("label").to_batches(max_chunksize=BATCH):
        own, own_ids, own_labels = _matrix(part["x"], width), part["vec_id"].to_numpy(), part["label"].to_numpy()
        allowed = ((own_labels[:, None] == labels) == same_label) & (own_ids[:, None] != ids)
        low, high = _matrix(part["low"]), _matrix(part["high"])
        exists = np.arange(low.shape[1]) < np.asarray(part["low"].value_lengths())[:, None]
        bounds = np.where(exists, low, 1).astype(float), np.where(exists, high, 0).astype(float)
        a, w, r, score = _fill(index, ids, own, allowed, *bounds, wanted, part["raised"].to_numpy(zero_copy_only=False))
        yield part, low, exists, a, w, ids[r], score


def _search(same_label: bool, wanted: int):
    """The best rows of one block for one part of the anchors."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})]
        if len(rows) and len(anchors):
            for part, _, _, a, w, ids, score in _searched(rows, anchors, same_label, wanted):
                positive, reached = (_matrix(part[c])[a, w] for c in ("positives", "scores"))
                out.append(pa.table({"anchor_id": part["vec_id"].to_numpy()[a], "positive_id": positive, "positive_score": reached, "vec_id": ids, "score": score}))
        return pa.concat_tables(out)

    return run


def _raise(same_label: bool, wanted: int):
    """Raises the low bounds of anchors to scores that enough rows of one block reach, so that other blocks need not look below."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return anchors
        out = []
        for part, low, exists, a, w, _, score in _searched(rows, anchors, same_label, wanted):
            last = np.full(low.shape, ANY)
            np.minimum.at(last, (a, w), score)
            enough = np.bincount(a * low.shape[1] + w, minlength=low.size).reshape(low.shape) >= wanted
            low = np.where(enough, last, low)
            ends = np.cumsum([0, *exists.sum(axis=1)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, low[exists], type=part["low"].type)
            part = part.set_column(part.schema.get_field_index("low"), part.schema.field("low"), lists)
            # Where nothing bounds a window yet, the threshold has to come down step by step.
            bounded = pa.array((low > -ANY).all(axis=1))
            out.append(part.set_column(part.schema.get_field_index("raised"), part.schema.field("raised"), bounded))
        return pa.Table.from_batches(out)

    return run


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """The ``wanted`` best rows of every anchor and window, merged from all blocks of rows, with their ``rank``."""
    blocks, parts = -(-rows.count() // BLOCK_ROWS) or 1, -(-anchors.count() // BLOCK_ANCHORS) or 1
    block, part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, parts))
    left = rows.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.withColumn("raised", F.lit(False)).withColumn("part", part)
    if blocks > 1:
        right = left.filter("block = 0").groupBy("part").cogroup(right.groupBy("part")).applyInArrow(_raise(same_label, wanted), right.schema)
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(_search(same_label, wanted), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= wanted)


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` whose score is ``least`` to ``most`` percent of the positive's.

    ``rows`` has vec_id, label and x (whole numbers); ``is_anchor`` is an SQL condition on them. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Ties go to the smaller vec_id. Rows with a NULL in any of the three take no part,
    nor do vectors of a squared length beyond 2^52; of rows that repeat a vec_id, one counts. A missing
    dimension counts as 0. Other columns are ignored; an empty table gives an empty result.
    """
    size = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v.cast("double") * v)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "x").filter((size < LARGEST) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = materialize(rows, "vectors")
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r")).select("vec_id", "r.*")
    anchors = materialize(anchors, "anchors")
    whole = anchors.selectExpr("*", "array(0L) as positives", "array(0L) as scores", f"array({-ANY}L) as low", f"array({ANY}L) as high")
    near = materialize(_best(rows, whole, True, positives), "positives")
    # Bounds as whole numbers: least <= 100 · negative / positive <= most.
    bound = near.select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive"), "score",
        F.expr(f"-((-{least} * score - pmod(-{least} * score, 100L)) div 100)").alias("low"), F.expr(f"({most} * score - pmod({most} * score, 100L)) div 100").alias("high"),
    )
    windows = bound.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("positive", "score", "low", "high"))).alias("w"))
    windows = windows.select("vec_id", F.col("w.positive").alias("positives"), F.col("w.score").alias("scores"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _best(rows, materialize(anchors.join(windows, "vec_id"), "windows"), False, negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector among all embeddings.

    Components are scaled to whole numbers, so that scores are exact. Every seventh vector counts under the next
    label, as mislabelled rows would. Vectors with a missing or non-finite component take no part.
    """
    rows = read_table(spark, root, "embeddings")
    finite = "embedding is not null and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('inf'))"
    label = "if(vec_id % 7 = 0, (label + 1) % 10, label) as label"
    rows = rows.filter(finite).selectExpr("vec_id", label, "transform(embedding, v -> cast(floor(256D * cast(v as double)) as bigint)) as x")
    return hard_negatives(rows, "vec_id % 50 = 0")
