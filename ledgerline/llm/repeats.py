"""Removal of passages that occur earlier in the corpus, byte for byte, by merged suffix orders.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier (in a smaller doc_id,
or before in the same document). Most of the corpus is settled without sorting suffixes:

1. Every window of ``LENGTH`` bytes has one anchor, the k-mer of least hash in it, so equal windows
   have equal anchors. Neighbouring windows with the same anchor form one string. Strings are looked
   up by anchor: a later copy of a string goes, and a string alone under its anchor stays.
2. Where different strings share an anchor, some of their windows may agree. Each block of documents
   makes the Burrows-Wheeler transform of its first copies of such strings. The owner of an anchor
   range merges these transforms: starting from one after the other, their interleave is refined by
   one symbol a round, using only the transforms, until suffixes that agree in ``LENGTH`` bytes stand
   in one interval. No suffix is compared or sorted again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import blocks as B
from ledgerline.llm.text import column_bytes, mix, prefix_hashes, slices, span_hashes
from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

LENGTH = 100
KMER = 32
# Finding anchors takes about 100 bytes of memory for each byte of a slice.
SLICE_BYTES = 1 << 19
# Does not occur in UTF-8 and sorts behind all that does.
END = 255
# Stands for two symbols with an end mark among them.
NO_PAIR = 65535


def find_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, end of the last one, anchor and string hash."""
    n, width = len(data), LENGTH - KMER + 1
    if n < LENGTH:
        return (*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2)
    sums = prefix_hashes(data)
    at = np.arange(n - KMER + 1)
    hashes = span_hashes(sums, at, at + KMER)
    low = np.uint64((1 << n.bit_length()) - 1)
    least, reach = (hashes & ~low) | at.astype(np.uint64), 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    anchor = (least & low).astype(np.int64)
    long = np.diff(bounds) >= LENGTH
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, bounds[:-1][long], 1)
    np.add.at(edges, bounds[1:][long] - LENGTH + 1, -1)
    inside = np.flatnonzero(np.cumsum(edges)[: n - LENGTH + 1])
    anchor = anchor[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(inside) > 1)
    # Neighbouring documents never share a run.
    new |= np.isin(inside, bounds)
    first = np.flatnonzero(new)
    start, end = inside[first], inside[np.append(first[1:], len(inside)) - 1] + LENGTH if len(first) else inside[first]
    # Least hashes lie close to zero; mixed once more, they fill all key ranges evenly.
    return start, end, mix(hashes[anchor[first]]), span_hashes(sums, start, end)


class _Block:
    """All runs of a block's documents, in the order that decides which copy is first."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("doc_id")
        ids = np.array(self.table["doc_id"].fill_null(-(1 << 63)).cast(pa.int64()))
        self.data, self.bounds = column_bytes(self.table["text"])
        self.data = self.data[self.bounds[0] : self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        parts, done = [], 0
        for part in slices(self.table["text"], SLICE_BYTES, lower=False):
            start, end, anchor, string = find_runs(part.data, part.bounds)
            parts.append((start + done, end + done, anchor, string))
            done += len(part.data)
        self.start, self.end, self.anchor, self.string = (np.concatenate(x) for x in zip(*parts, strict=True))
        row = np.searchsorted(self.bounds, self.start, "right") - 1
        # Rows that repeat a doc_id follow one another as if they were one text.
        first_row = np.searchsorted(ids, ids, "left")
        self.doc, self.at = ids[row], self.start - self.bounds[first_row[row]]
        order = np.lexsort((self.start, self.string, self.anchor))
        a, s = self.anchor[order], self.string[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (s[1:] != s[:-1])
        #: The first copy of each distinct string, by anchor, and for every run the string it is.
        self.distinct = order[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1

    def shards(self, chosen: np.ndarray, ranges: int):
        """Indices of the chosen distinct strings for each anchor range that has some."""
        edges = B.split_ranges(self.anchor[chosen], ranges)
        return [(i, chosen[a:b]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]


STRINGS = "part int, block long, anchors binary, strings binary, docs binary, places binary"


def _list_strings(ranges: int):
    def strings(table: pa.Table) -> pa.Table:
        own = _Block(table)
        rows = own.shards(own.distinct, ranges)
        packed = lambda values: pa.array([B.pack(np.ascontiguousarray(values[i])) for _, i in rows], pa.binary())
        return pa.table(
            {
                "part": pa.array([i for i, _ in rows], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                "anchors": pa.array([B.pack_keys(own.anchor[i]) for _, i in rows], pa.binary()),
                "strings": packed(own.string),
                "docs": packed(own.doc),
                "places": packed(own.at),
            }
        )

    return strings


FIRST, SHARED = 1, 2


def _judge(table: pa.Table) -> pa.Table:
    """For each distinct string of each block: is its copy the corpus's first (``FIRST``), and does its
    anchor have other strings (``SHARED``)?"""
    anchors = [B.unpack_keys(x.as_py()) for x in table["anchors"]]
    ends = np.cumsum([len(a) for a in anchors])
    anchor = np.concatenate(anchors)
    string, doc, place = (np.concatenate([B.unpack(x.as_py(), t) for x in table[c]]) for c, t in (("strings", np.uint64), ("docs", np.int64), ("places", np.int64)))
    order = np.lexsort((place, doc, string, anchor))
    a, s = anchor[order], string[order]
    new_anchor = np.ones(len(order), bool)
    new_anchor[1:] = a[1:] != a[:-1]
    new = new_anchor.copy()
    new[1:] |= s[1:] != s[:-1]
    group = np.cumsum(new_anchor) - 1
    state = np.zeros(len(order), np.uint8)
    state[order] = new * FIRST + (np.bincount(group, new)[group] > 1) * SHARED
    return pa.table(
        {
            "part": table["part"].cast(pa.int32()),
            "block": table["block"],
            "states": pa.array([x.tobytes() for x in np.split(state, ends[:-1])], pa.binary()),
        }
    )


def transform(texts: list[np.ndarray]) -> np.ndarray:
    """Burrows-Wheeler transform of strings, each closed by an end mark of its own."""
    data = np.concatenate([x for text in texts for x in (text, [END])]).astype(np.int64)
    n, reach = len(data), 1
    marks = data == END
    rank = data.copy()
    rank[marks] += np.arange(marks.sum())
    while True:
        key = rank * (n + 256 + len(texts)) + np.append(rank[reach:], np.zeros(min(reach, n), np.int64))[:n]
        order = np.argsort(key, kind="stable")
        own = key[order]
        steps = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])])
        rank[order] = steps
        if steps[-1] == n - 1:
            return data[order - 1].astype(np.uint8)
        reach *= 2


def merge(transforms: list[np.ndarray], depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms until suffixes are in order by ``depth`` symbols.

    Returns for every row of the transforms, taken one after the other, the row of the suffix one
    symbol longer, and the interval of suffixes that share its first ``depth`` symbols.
    """
    symbols = np.concatenate(transforms)
    longer, done = np.empty(len(symbols), np.int32), 0
    for own in transforms:
        longer[np.argsort(own, kind="stable") + done] = np.arange(done, done + len(own), dtype=np.int32)
        done += len(own)
    # Two rounds are made in one: each suffix gets the two symbols in front of it at once.
    pairs = symbols[longer].astype(np.uint16) << 8 | symbols
    pairs[(symbols == END) | (symbols[longer] == END)] = NO_PAIR
    steps = [(symbols, longer, END)] * (depth % 2) + [(pairs, longer[longer], NO_PAIR)] * (depth // 2)
    # A suffix that is alone in its interval stays alone with any symbol in front: it leaves the
    # interleave, and so do end marks, as no match crosses them.
    interleave = np.arange(done, dtype=np.int32)
    interval = np.zeros(done, np.int32)
    for front, target, end in steps:
        symbol = front[interleave]
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        kept = np.searchsorted(symbol, front.dtype.type(end))
        order, symbol = order[:kept], symbol[:kept]
        interleave, interval = target[interleave[order]], interval[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])
        interleave, interval = interleave[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    # Numbers from ``done`` on are free for the suffixes that are alone.
    out = np.arange(done, 2 * done, dtype=np.int64)
    out[interleave] = interval - 1
    return longer, out


SHARDS = "part int, block long, symbols binary, sizes binary, docs binary, places binary"


def _transforms(ranges: int):
    def transforms(table: pa.Table, states: pa.Table) -> pa.Table:
        own = _Block(table)
        state = _states(states)
        rows = own.shards(own.distinct[state == FIRST | SHARED], ranges)
        packed = lambda values: pa.array([B.pack(np.ascontiguousarray(values[i])) for _, i in rows], pa.binary())
        bwt = [transform([own.data[a:b] for a, b in zip(own.start[i], own.end[i], strict=True)]).tobytes() for _, i in rows]
        return pa.table(
            {
                "part": pa.array([i for i, _ in rows], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                "symbols": pa.array(bwt, pa.binary()),
                "sizes": packed(own.end - own.start),
                "docs": packed(own.doc),
                "places": packed(own.at),
            }
        )

    return transforms


def _states(states: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in states.sort_by("part")["states"]), np.uint8)


def _merge_shards(table: pa.Table) -> pa.Table:
    """For each window of each string, in order: does it also start earlier, in another string?"""
    shards = [np.frombuffer(x.as_py(), np.uint8) for x in table["symbols"]]
    longer, interval = merge(shards)
    size, doc, place = ([B.unpack(x.as_py(), np.int64) for x in table[c]] for c in ("sizes", "docs", "places"))
    # The rows of the end marks are a transform's last ones, in the order of its strings.
    ends = np.cumsum([len(s) for s in shards])
    row = np.concatenate([np.arange(e - len(s), e) for e, s in zip(ends, size, strict=True)])
    per_shard = np.cumsum([int((s - LENGTH + 1).sum()) for s in size])
    size, doc, place = map(np.concatenate, (size, doc, place))
    first = np.cumsum(size - LENGTH + 1) - (size - LENGTH + 1)
    total = int(per_shard[-1])
    kind, where, docs = (np.empty(total, np.int64) for _ in range(3))
    active = np.arange(len(size))
    for length in range(1, int(size.max()) + 1):
        active = active[size[active] >= length]
        row[active] = longer[row[active]]
        if length >= LENGTH:
            offset = size[active] - length
            slot = first[active] + offset
            kind[slot], docs[slot], where[slot] = interval[row[active]], doc[active], place[active] + offset
    order = np.lexsort((where, docs, kind))
    repeated = np.zeros(total, bool)
    repeated[order[1:]] = kind[order[1:]] == kind[order[:-1]]
    return pa.table(
        {
            "part": table["part"].cast(pa.int32()),
            "block": table["block"],
            "repeated": pa.array([np.packbits(x).tobytes() for x in np.split(repeated, per_shard[:-1])], pa.binary()),
        }
    )


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(ranges: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(table)
        judged, merged = (answers.filter(pc.is_valid(answers[c])) for c in ("states", "repeated"))
        state = _states(judged)
        first = np.zeros(len(own.start), bool)
        first[own.distinct[(state & FIRST) > 0]] = True
        cover = np.zeros(len(own.data) + 1, np.int64)
        np.add.at(cover, own.start[~first], 1)
        np.add.at(cover, own.end[~first], -1)
        bits = {r["part"]: r["repeated"] for r in merged.to_pylist()}
        for part, strings in own.shards(own.distinct[state == FIRST | SHARED], ranges):
            windows = own.end[strings] - own.start[strings] - LENGTH + 1
            offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            at = np.repeat(own.start[strings], windows) + offset
            at = at[np.unpackbits(np.frombuffer(bits[part], np.uint8), count=len(at)).astype(bool)]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + LENGTH, -1)
        gone = np.cumsum(cover[:-1]) > 0
        rows = []
        for a, b in zip(own.bounds[:-1], own.bounds[1:], strict=True):
            g = gone[a:b]
            rows.append((b - a, g.sum(), (g[1:] & ~g[:-1]).sum() + g[:1].sum(), own.data[a:b][~g].tobytes()))
        columns = [pa.array([int(r[k]) for r in rows], pa.int64()) for k in range(3)]
        return pa.table([own.table["doc_id"].cast(pa.int64()), *columns, pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeats(docs: DataFrame, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Cut repeated passages out of all texts (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes, which may
    begin or end inside a character. NULL counts as an empty text. Rows that repeat a doc_id are read as
    one text after the other, NULL ids as one id before all others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    size = B.text_bytes(docs)
    n_blocks, ranges = B.block_count(size, block_bytes), B.range_count(size)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"))
    texts = dealt.groupBy("block")
    strings = texts.applyInArrow(_list_strings(ranges), STRINGS)
    # Asked for by number, as the ranges are small but slow: the planner would put many in one task.
    by_range = lambda packets: packets.repartition(2 * ranges, "part").groupBy("part")
    judged = B.materialize(by_range(strings).applyInArrow(_judge, "part int, block long, states binary"), "strings")
    shards = texts.cogroup(judged.groupBy("block")).applyInArrow(_transforms(ranges), SHARDS)
    merged = by_range(shards).applyInArrow(_merge_shards, "part int, block long, repeated binary")
    answers = judged.withColumn("repeated", F.lit(None).cast("binary")).union(
        merged.select("part", "block", F.lit(None).cast("binary").alias("states"), "repeated")
    )
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_remove(ranges), KEPT)


def run_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
