"""A Merkle tree over a corpus: one root that stands for every byte of it, and a short proof for each document.

Documents of one language are the leaves of a tree of their own, in the order of their ids; the roots of these
trees are the leaves of the last one. Only every tenth level of a tree is stored. A proof needs
levels between them, so each aligned subtree is computed again from the stored nodes below it, gives its
nodes their siblings, and is forgotten.

A node is the SHA-256 of the text of its children's digests, in lowercase hex. The last node of a level may
have one child.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import materialize
from ledgerline.sources.tables import read_table

# Levels from one stored level to the next: subtrees of 1,024 nodes.
STORED_EVERY = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, NULL as a hyphen."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of each leaf in its ``tree``, and the ``height`` of that tree.

    Leaves are sorted in ranges, and each range counts from where the one before ends, so that a tree
    of any size is ranked by many tasks.
    """
    names = leaves.columns
    leaves = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of this id are the range, the lower ones the row in it.
    leaves = materialize(leaves.withColumn("id", F.monotonically_increasing_id()), "sorted-leaves").withColumn("range", F.shiftright("id", 33))
    parts = leaves.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    size = F.sum("n").over(tree)
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("int")
    parts = parts.select("tree", "range", (before - F.col("first")).alias("shift"), height.alias("height"))
    return leaves.join(parts, ["tree", "range"]).select(*names, (F.col("id") + F.col("shift")).alias("pos"), "height")


def _levels(nodes: list[str], count: int) -> list[list[str]]:
    """``nodes`` and the ``count`` levels above them."""
    levels = [nodes]
    for _ in range(count):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _with_subtree(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.shiftright("pos", STORED_EVERY))


def _summit(done: int):
    """Replaces a subtree by its top node, ``done`` levels being below it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        tree, subtree, height = (table[c][0].as_py() for c in ("tree", "subtree", "height"))
        top = _levels(table["hash"].to_pylist(), min(max(height - done, 0), STORED_EVERY))[-1]
        return pa.table({"tree": [tree], "pos": [subtree], "height": pa.array([height], pa.int32()), "hash": top})

    return run


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves (tree, pos, height, hash) to one node per tree."""
    most = nodes.agg(F.max("height")).first()[0] or 1
    stored = [nodes]
    for done in range(0, most, STORED_EVERY):
        groups = _with_subtree(stored[-1].select("tree", "pos", "height", "hash")).groupBy("tree", "subtree")
        stored.append(materialize(groups.applyInArrow(_summit(done), "tree string, pos long, height int, hash string"), "tree-level"))
    return stored


def _siblings(done: int, names: list[str], given: list[str]):
    """Gives the nodes of a subtree their proofs: their siblings in it, then the proof of its top."""

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        levels = _levels(table["hash"].to_pylist(), min(max(table["height"][0].as_py() - done, 0), STORED_EVERY))[:-1]
        # Each level's entries, as seen from below.
        signs = [[("L" if i % 2 else "R") + row[i ^ 1] if i ^ 1 < len(row) else "" for i in range(len(row))] for row in levels]
        rest = top["proof"][0].as_py()
        proofs = [[row[i >> k] for k, row in enumerate(signs)] + rest for i in range(len(table))]
        out = table.select(names).append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name in given:
            out = out.append_column(name, pa.array([top[name][0].as_py()] * len(table), top[name].type))
        return out

    return run


def prove(stored: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with all their columns, and with their ``proof``: what to join at each level, from the leaf up.

    An entry is L or R (where the sibling stands) and the sibling's digest, or empty where a node has no sibling.
    ``tops`` (tree, proof and other columns) says how the proofs go on above each tree; the other columns are
    given to all leaves of the tree.
    """
    above = tops.withColumn("subtree", F.lit(0).cast("long"))
    given = [f for f in tops.schema.fields if f.name not in ("tree", "proof")]
    for level in reversed(range(len(stored) - 1)):
        fields = stored[level].schema.fields
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "proof array<string>", *(f"`{f.name}` {f.dataType.simpleString()}" for f in given)])
        emit = _siblings(level * STORED_EVERY, [f.name for f in fields], [f.name for f in given])
        found = _with_subtree(stored[level]).groupBy("tree", "subtree").cogroup(above.groupBy("tree", "subtree")).applyInArrow(emit, schema)
        above = found.select("tree", F.col("pos").alias("subtree"), "proof", *[f.name for f in given])
    return found


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def parent(node: Column, entry: Column) -> Column:
        other = F.substring(entry, 2, 64)
        return F.sha2(F.when(F.startswith(entry, F.lit("L")), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, parent)


def build_manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Prove every leaf. ``leaves`` has ``tree`` (not NULL), ``hash`` and any other columns; ``order`` names those that sort a tree.

    Adds ``pos`` and ``height``, ``proof``, ``subroot`` (of the leaf's tree) and ``root`` (of all trees, sorted by name). Rows that are
    equal in ``order`` are sorted by their hash; repeated rows are leaves of their own. No leaves give no rows.
    """
    stored = grow(ranked(leaves, [*order, "hash"]))
    # One row per tree from here on.
    by_name, count = Window.orderBy("tree"), F.count("*").over(Window.partitionBy())
    roots = stored[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(by_name) - 1).cast("long").alias("pos"),
        F.when(count > 1, F.length(F.bin(count - 1))).otherwise(0).cast("int").alias("height"), "hash", F.col("tree").alias("name"),
    )
    upper = grow(materialize(roots, "tree-roots"))
    last = upper[-1].select("tree", F.array().cast("array<string>").alias("proof"), F.col("hash").alias("root"))
    tops = prove(upper, last).select(F.col("name").alias("tree"), "proof", F.col("hash").alias("subroot"), "root")
    return prove(stored, materialize(tops, "tree-proofs"))


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digest, proof and check of every document, also for documents of which one field was changed afterwards.

    Trees are languages, NULL first. One document in seven, by the checksum of its id, is checked with a length
    that is one too large, which its proof must expose; a NULL length stays, and so does the document.
    """
    docs = read_table(spark, root, "documents").select(*FIELDS)
    fields = {c: F.col(c) for c in FIELDS}
    picked = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    changed = F.when(picked, row_digest({**fields, "n_chars": F.col("n_chars") + 1}))
    # Texts are read once; all later steps see digests only.
    leaves = materialize(docs.select("doc_id", tree.alias("tree"), row_digest(fields).alias("hash"), changed.alias("changed")), "leaves")
    proofs = build_manifest(leaves, ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    found = proofs.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "hash"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
