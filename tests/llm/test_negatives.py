"""Hard negatives against a search of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import negatives


def _brute_force(rows):
    found = []
    for a, label, x in rows:
        if a % 50:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, other, y in rows if i != a))
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["spread", "ties", "large"])
def test_negatives_equal_brute_force(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 4)
    draw = np.random.default_rng(3)
    vectors = {"spread": draw.normal(size=(600, 20)) / 4, "ties": draw.integers(-1, 2, (600, 5)) / 256, "large": draw.normal(size=(600, 20)) * 1e4}[kind]
    given = [(i, i % 3 if kind != "ties" else i % 40, [float(v) for v in x]) for i, x in enumerate(vectors)]
    rows = [(i, (y + 1) % 10 if i % 7 == 0 else y, [math.floor(256 * v) for v in x]) for i, y, x in given]
    odd = [(700, None, [1.0] * 20), (750, 1, None), (800, 1, [math.nan] * 20), (850, 1, [math.inf] * 20), (900, 1, [1.0, None]), given[50]]
    df = spark.createDataFrame([(*r, 0, "x") for r in [*given, *odd]], "vec_id long, label int, embedding array<double>, block int, x string")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in negatives.run_hard_negatives(spark, str(tmp_path)).collect())
    want = _brute_force(rows)
    assert len(want) > 50 and got == want


def test_no_rows_and_unequal_lengths(spark):
    schema = "vec_id long, label int, x array<long>"
    assert negatives.hard_negatives(spark.createDataFrame([], schema), "vec_id = 0").count() == 0
    rows = [(0, 1, [10, 0, 5]), (1, 1, [10]), (2, 2, [7, 9]), (3, 2, []), (4, None, [8])]
    got = negatives.hard_negatives(spark.createDataFrame(rows, schema), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 100, 70)]


def test_repeated_ids_and_vectors_of_zeros(spark):
    draw = np.random.default_rng(5)
    rows = [(i, i % 3, draw.integers(-3, 4, 18).tolist()) for i in range(300)]
    rows[50] = (50, 2, [0] * 18)
    rows[51] = (51, 0, [0] * 18)
    # Of each repeated id, the row with the smallest label and vector counts.
    later = [(i, label + (i % 2), [9] * 18) for i, label, _ in rows[40:60]]
    schema = "vec_id long, label int, x array<long>"
    got = negatives.hard_negatives(spark.createDataFrame([*later, *rows], schema), "vec_id % 50 = 0").collect()
    assert sorted(tuple(r) for r in got) == _brute_force(rows)


def _table(n, dimensions):
    """Rows of four labels, which are also anchors with one open window."""
    vectors = np.random.default_rng(7).integers(-9, 10, (n, dimensions)).tolist()
    windows = {"positives": [[0]] * n, "scores": [[0]] * n, "low": [[-negatives.ANY]] * n, "high": [[negatives.ANY]] * n, "raised": [False] * n}
    return pa.table({"vec_id": range(n), "label": [i % 4 for i in range(n)], "x": vectors} | windows)


def test_anchors_meet_only_rows_of_their_label(monkeypatch):
    searched, above = [], negatives._Index.above

    def recorded(self, anchors, floors, allowed):
        searched.append(int(allowed.any(axis=0).sum()))
        return above(self, anchors, floors, allowed)

    monkeypatch.setattr(negatives._Index, "above", recorded)
    monkeypatch.setattr(negatives, "BATCH", 10)
    rows = _table(200, 8)
    found = negatives._search(True, 2)(rows, rows.slice(0, 40))
    assert len(found) == 80 and max(searched) == 50


def test_one_block_bounds_the_search_of_others():
    rows = _table(90, 8)
    # One label has a single row, so that nothing bounds its anchor's window.
    labels = pa.array([9, *rows["label"].to_pylist()[1:]])
    rows = rows.set_column(1, "label", labels)
    x, y = np.array(rows["x"].to_pylist()), labels.to_numpy()
    got = negatives._raise(True, 2)(rows, rows)
    for r in got.to_pylist():
        i = r["vec_id"]
        others = sorted((x[j] @ x[i] for j in range(90) if j != i and y[j] == y[i]), reverse=True)
        assert r["raised"] == (i > 0) and r["low"] == [others[1] if i else -negatives.ANY]
    assert len(got) == 90 and negatives._raise(True, 2)(rows.slice(0, 0), rows).equals(rows)
