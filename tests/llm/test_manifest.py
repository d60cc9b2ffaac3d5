"""Merkle manifests against a direct computation of whole trees."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """All levels of a tree, and each leaf's siblings from left to right, from the leaf up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    proofs = [[row[(i >> k) ^ 1] for k, row in enumerate(levels[:-1]) if (i >> k) ^ 1 < len(row)] for i in range(len(nodes))]
    return levels[-1][0], proofs


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("sizes", [{"en": 21, None: 5, "é": 1, "": 2, "de": 16}, {"en": 1}, {}])
def test_manifest_equals_whole_trees(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "STORED_EVERY", 2)
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i, None if i % 5 == 0 else f"s{i}", lang, None if i % 4 == 0 else i, None if i % 6 == 0 else "täxt " * (i % 9)))
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumns({"tree": F.lit(1), "pos": F.lit("x")}).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.run_manifest(spark, str(tmp_path)).collect()}
    assert set(got) == {r[0] for r in rows}

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _tree([_leaf(r) for r in rows if r[2] == lang]) for lang in langs}
    if rows:
        root, upper = _tree([trees[lang][0] for lang in langs])
    for at, lang in enumerate(langs):
        for row, proof in zip([r for r in rows if r[2] == lang], trees[lang][1], strict=True):
            r = got[row[0]]
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            assert (r.leaf, r.subroot, r.root) == (_leaf(row), trees[lang][0], root)
            assert r.proof_sha256 == _hash(*proof, *upper[at])
            assert r.verified != changed and (r.folded_root == root) == r.verified


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [("t", _hash(str(i % 3)), None if i % 2 else 7) for i in range(9)]
    got = manifest.build_manifest(spark.createDataFrame(rows, "tree string, hash string, doc_id long"), ["doc_id"])
    found = got.select("hash", "root", manifest.folded(F.col("hash"), F.col("proof")).alias("folded")).collect()
    ordered = sorted(rows, key=lambda r: (r[2] is not None, r[1]))
    root, _ = _tree([h for _, h, _ in ordered])
    assert len(found) == 9 and {(r.root, r.folded) for r in found} == {(root, root)}
