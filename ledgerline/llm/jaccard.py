"""Groups of near-equal documents by Jaccard similarity of word shingles.

The join is a sparse product of the document-by-shingle matrix with itself, kept small by bounds
that lose no pair:

* Shingles are ordered from rare to common over the whole corpus. Two sets that overlap enough share
  a shingle among the first few of both, so a set whose first shingles occur nowhere else is done.
* Sets that share such a shingle, directly or in a chain, form one candidate group, whose rows meet
  in one place. A group too large for one task is cut into shards (see ``near_copies``).
* Within a group, rows are multiplied block by block; overlap counts below the bound that follows
  from both sizes are discarded, and a row leaves the product once it is linked, as only
  connectivity is wanted. Thousands of near copies therefore cost about as much as their texts.

Documents with equal shingle sets are one row of the matrix throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import blocks as B
from ledgerline.llm.text import column_word_hashes, mix
from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

GROUP_SHINGLES = 8_000_000
PRODUCT_ENTRIES = 4_000_000
EDGES = "a long, b long"


def shingle_sets(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after another, and the texts' bounds. A text with
    fewer words than ``width`` has its whole sequence as one shingle; without words it has none."""
    words, bounds = column_word_hashes(column)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] + words[k:] + np.uint64(k + 1))
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * np.uint64(3) + word)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _request(width: int, ranges: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = B.distinct(shingle_sets(table["text"], width)[0])
        return B.requests(table["block"][0].as_py(), keys, counts, ranges)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """In how many documents each shingle occurs."""
    keys, counts, ends = B.gathered(table)
    total = B.summed(*B.grouped(keys), counts)
    return pa.table(
        {
            "part": table["part"].cast(pa.int32()),
            "block": table["block"],
            "counts": pa.array([B.pack(x) for x in np.split(total, ends[:-1])], pa.binary()),
        }
    )


ROWS = "doc_id long, n_shingles long, low long, high long, shared binary, first array<long>"


def _rows(width: int, percent: int):
    def rows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Size and digest of each set; with the first of equal sets in the block also its shingles
        that occur elsewhere, and which of them stand among its rarest."""
        sets, bounds = shingle_sets(docs["text"], width)
        at = np.searchsorted(np.unique(sets), sets)
        seen = B.replies(answers)[at]
        low, high, shared, first, done = [], [], [], [], set()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own, n = sets[a:b], int(b - a)
            digest = (int(own.sum(dtype=np.uint64).view(np.int64)), int(mix(own).sum(dtype=np.uint64).view(np.int64)))
            low.append(digest[0])
            high.append(digest[1])
            often = seen[a:b] > 1
            # Sets of n and m >= n elements that link have at least percent% of m in common.
            spare = n - -(-percent * n // 100) + 1 - int(n - often.sum())
            if n and spare > 0 and digest not in done:
                done.add(digest)
                own, times = own[often], seen[a:b][often]
                shared.append(own.tobytes())
                first.append(own[np.lexsort((own, times))][:spare].view(np.int64))
            else:
                shared.append(None)
                first.append(None)
        return pa.table(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "n_shingles": pa.array(np.diff(bounds), pa.int64()),
                "low": pa.array(low, pa.int64()),
                "high": pa.array(high, pa.int64()),
                "shared": pa.array(shared, pa.binary()),
                "first": pa.array(first, pa.list_(pa.int64())),
            }
        )

    return rows


class _Columns:
    """The matrix by column: for each shingle, the rows that hold it."""

    def __init__(self, sets: list[np.ndarray], alive: np.ndarray) -> None:
        self.rows = np.flatnonzero(alive)
        keys = np.concatenate([np.zeros(0, np.int64), *(sets[i] for i in self.rows)])
        owner = np.repeat(self.rows, [len(sets[i]) for i in self.rows])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]

    def overlaps(self, sets: list[np.ndarray], block: list[int], n: int) -> np.ndarray:
        """Overlap counts of the block's rows with all rows."""
        keys = np.concatenate([sets[i] for i in block])
        line = np.repeat(np.arange(len(block)), [len(sets[i]) for i in block])
        start, end = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        many = end - start
        steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        cells = np.repeat(line, many) * n + self.owner[np.repeat(start, many) + steps]
        return np.bincount(cells, minlength=len(block) * n).reshape(len(block), n)


def link_rows(sets: list[np.ndarray], sizes: np.ndarray, percent: int, sources: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all rows which links of at least ``percent`` similarity connect.

    With ``sources`` (a mask), only links of those rows are searched.
    """
    n, links = len(sets), []
    alive, seeds = np.ones(n, bool), np.ones(n, bool) if sources is None else sources
    columns, held = _Columns(sets, alive), n
    for seed in np.flatnonzero(seeds):
        if not alive[seed]:
            continue
        alive[seed] = False
        waiting = [int(seed)]
        while waiting and alive.any():
            if alive.sum() < held / 2:
                columns, held = _Columns(sets, alive), int(alive.sum())
            # Each row of a block brings at most all held entries.
            room = max(1, PRODUCT_ENTRIES // max(n, len(columns.keys)))
            block, waiting = waiting[:room], waiting[room:]
            common = columns.overlaps(sets, block, n)
            union = sizes[block][:, None] + sizes[None, :] - common
            enough = (100 * common >= percent * union) & (common > 0) & alive[None, :]
            for j in np.flatnonzero(enough.any(axis=0)):
                links.append((block[int(enough[:, j].argmax())], int(j)))
                if sources is None:
                    alive[j] = False
                    waiting.append(int(j))
    return links


def _link_group(percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids = np.array(table["rep"])
        sets = [np.frombuffer(x.as_py(), np.int64) for x in table["shared"]]
        sources = np.array(table["source"])
        links = link_rows(sets, np.array(table["n_shingles"]), percent, None if sources.all() else sources)
        pairs = np.array([(ids[i], ids[j]) for i, j in links], np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def _link_candidates(spark: SparkSession, rows: DataFrame, groups: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links within candidate groups.

    A group of more than ``limit`` shingles is cut into shards that all hold its smallest document.
    What that leaves unconnected to the group's largest part is then compared with every shard, so
    no link between different parts is lost, and near copies by the million stay cheap.
    """
    member = rows.join(groups, F.col("rep") == F.col("node"), "left").withColumn("grp", F.coalesce("component", "rep"))
    member = member.select("rep", "n_shingles", "shared", "grp")
    sizes = member.groupBy("grp").agg(F.count("*").alias("members"), F.sum(F.octet_length("shared") / 8).alias("entries"), F.min("rep").alias("pivot"))
    sizes = sizes.filter("members > 1").withColumn("shards", F.ceil(F.col("entries") / limit))
    member = B.materialize(member.join(sizes, "grp"), "candidates")
    shard = F.pmod(F.xxhash64("rep"), F.col("shards"))
    everywhere = F.when(F.col("rep") == F.col("pivot"), F.sequence(F.lit(0), F.col("shards") - 1)).otherwise(F.array(shard))
    dealt = member.select("grp", "rep", "n_shingles", "shared", F.explode(everywhere).alias("shard"), F.lit(True).alias("source"))
    links = dealt.groupBy("grp", "shard").applyInArrow(_link_group(percent), EDGES)
    large = member.filter("shards > 1")
    if large.isEmpty():
        return links
    links = B.materialize(links, "links")
    parts = B.components(spark, links)
    large = large.join(parts, F.col("rep") == F.col("node"), "left").withColumn("part", F.coalesce("component", "rep"))
    counted = large.groupBy("grp", "part").count()
    main = counted.groupBy("grp").agg(F.max_by("part", "count").alias("main"))
    large = B.materialize(large.select("grp", "rep", "n_shingles", "shared", "shards", "part").join(main, "grp"), "shards")
    outside = large.filter("part <> main").withColumn("piece", F.pmod(F.xxhash64("rep"), F.col("shards")))
    pieces = outside.select("grp", "piece").distinct()
    source = outside.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn("source", F.lit(True))
    target = large.withColumn("shard", shard).withColumn("source", F.lit(False)).join(pieces, "grp")
    columns = ["grp", "piece", "shard", "rep", "n_shingles", "shared", "source"]
    more = source.select(columns).union(target.select(columns))
    return links.union(more.groupBy("grp", "piece", "shard").applyInArrow(_link_group(percent), EDGES))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, group_shingles: int = GROUP_SHINGLES, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Connected groups of documents whose shingle sets link.

    Two documents link when their intersection is at least ``percent`` % of their union. Returns for
    each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id
    that links reach. NULL and empty texts have no shingles and stay alone, as does a row without
    doc_id. Repeated rows give repeated results; an empty table gives none.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    size = B.text_bytes(docs)
    n_blocks, ranges = B.block_count(size, block_bytes), B.range_count(size)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"))
    asked = dealt.groupBy("block").applyInArrow(_request(width, ranges), B.REQUESTS)
    answers = asked.groupBy("part").applyInArrow(_answer, "part int, block long, counts binary")
    rows = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_rows(width, percent), ROWS)
    rows = B.materialize(rows, "shingle-sets")

    digest = ["n_shingles", "low", "high"]
    equal = rows.filter("n_shingles > 0 and first is not null and doc_id is not null")
    least = rows.filter("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("rep"))
    sets = equal.groupBy(digest).agg(F.first("shared").alias("shared"), F.first("first").alias("first"))
    sets = B.materialize(sets.join(least, digest), "distinct-sets")
    rare = sets.select(F.explode("first").alias("key"), "rep")
    lowest = rare.groupBy("key").agg(F.min("rep").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = B.components(spark, rare.join(lowest, "key").select(F.col("rep").alias("a"), "b"))
    links = _link_candidates(spark, sets.select("rep", "n_shingles", "shared"), groups, percent, group_shingles)
    joined = B.components(spark, links)
    classes = sets.select(*digest, "rep").join(joined, F.col("rep") == F.col("node"), "left")
    classes = classes.select(*digest, F.coalesce("component", "rep").alias("component_id"))
    return rows.select("doc_id", *digest).join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents: 4-word shingles, 85 % similarity."""
    return near_copies(read_table(spark, root, "documents"), width=4, percent=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Corpus stage: of each group of near copies (5-word shingles, 80 % similarity), the document
    with the smallest doc_id stays. Of repeated rows of one doc_id, one stays."""
    ids = near_copies(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    # Copies grow with the corpus, so their ids are not broadcast. The row travels as one value, so that its column names cannot clash.
    kept = docs.join(ids.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns).select(F.struct("*").alias("row"))
    order = Window.partitionBy("row.doc_id").orderBy(F.lit(0))
    return kept.withColumn("copy", F.row_number().over(order)).filter("copy = 1 or row.doc_id is null").select("row.*")
