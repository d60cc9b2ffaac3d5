"""Language-model scores by deleted interpolation.

Maximum-likelihood bigram estimates are mixed with a smoothed unigram estimate. The weight of the
bigram depends on how often its context was seen: contexts are put into buckets by the logarithm of
their count, and each bucket's weight is learned by expectation-maximisation on documents whose own
counts are taken out of the estimates (one in eight learning documents, chosen by document id).

Words are runs of bytes between ASCII white space, A-Z read as a-z; each text is closed by one end
token, which is also the context of a text's first word. A NULL or empty text is one end token.
Repeated rows are scored each; a NULL doc_id is treated like any other value; an empty table gives
an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import blocks as B
from ledgerline.llm.text import column_word_hashes, mix
from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

TEST, WEIGHTS, COUNTS = 0, 1, 2
END = np.uint64(0x5851F42D4C957F2D)
BINS_PER_OCTAVE = 32
MAX_OCTAVES = 62
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_ONE = np.uint64(1)


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by the end token, and the texts' bounds."""
    words, bounds = column_word_hashes(column)
    bounds = bounds + np.arange(len(bounds))
    tokens = np.full(bounds[-1], END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[bounds[1:] - 1] = False
    tokens[inner] = words
    return tokens, bounds


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Even keys for tokens and odd keys for each token with the one before it."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return tokens & ~_ONE, mix(before * np.uint64(0xD1342543DE82EF95) + tokens) | _ONE


def _request(ranges: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, _ = _tokens(table["text"])
        keys, counts = B.distinct(np.concatenate(_keys(tokens)))
        role = table["role"][0].as_py()
        return B.requests(table["block"][0].as_py(), keys, counts, ranges, role)

    return ask


ANSWERS = (
    "part int, block long, role int, counts binary, rest binary, "
    "tokens long, distinct_tokens long, rest_tokens long, rest_distinct long"
)


def _answer(table: pa.Table) -> pa.Table:
    """Counts in all learning documents, and for the weight-learning blocks also without those."""
    keys, counts, ends = B.gathered(table)
    roles = np.repeat(np.array(table["role"]), np.diff(ends, prepend=0))
    order, first = B.grouped(keys)
    learned = B.summed(order, first, np.where(roles == TEST, 0, counts))
    rest = B.summed(order, first, np.where(roles == COUNTS, counts, 0))
    one = order[first]
    one = one[(keys[one] & _ONE) == 0]
    n = len(ends)
    spans = list(zip(np.concatenate([[0], ends[:-1]]), ends, table["role"].to_pylist(), strict=True))
    once = lambda value: pa.array([int(value)] + [0] * (n - 1), pa.int64())
    return pa.table(
        {
            "part": table["part"].cast(pa.int32()),
            "block": table["block"],
            "role": table["role"],
            "counts": pa.array([B.pack(learned[a:b]) for a, b, _ in spans], pa.binary()),
            "rest": pa.array([B.pack(rest[a:b]) if r == WEIGHTS else None for a, b, r in spans], pa.binary()),
            "tokens": once(learned[one].sum(dtype=np.int64)),
            "distinct_tokens": once((learned[one] > 0).sum()),
            "rest_tokens": once(rest[one].sum(dtype=np.int64)),
            "rest_distinct": once((rest[one] > 0).sum()),
        }
    )


def _looked_up(docs: pa.Table, answers: pa.Table, column: str):
    """Per token: its own count, its context's count and the bigram's count."""
    tokens, bounds = _tokens(docs["text"])
    singles, pairs = _keys(tokens)
    _, at = np.unique(np.concatenate([singles, pairs]), return_inverse=True)
    counts = B.replies(answers, column).astype(np.float64)[at]
    own, pair = counts[: len(tokens)], counts[len(tokens) :]
    # Every text ends with the end token, so the count before a first token is that of text ends.
    ends = own[bounds[1] - 1]
    return bounds, own, np.concatenate([[ends], own[:-1]]), pair


def _unigram(counts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    return (counts + 0.5) / (total + 0.5 * (distinct + 1))


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(context, 1))).astype(np.int64)


def _ratios(total: int, distinct: int):
    """Count held-out bigrams by context bucket and by how much the bigram estimate exceeds the
    unigram one: all that the weights depend on."""

    def ratios(docs: pa.Table, answers: pa.Table) -> pa.Table:
        out = {"bucket": pa.array([], pa.int32()), "bin": pa.array([], pa.int32()), "n": pa.array([], pa.int64())}
        if docs.num_rows:
            _, own, context, pair = _looked_up(docs, answers, "rest")
            own, context, pair = (x[context > 0] for x in (own, context, pair))
            with np.errstate(divide="ignore"):
                octaves = np.log2(pair / context / _unigram(own, total, distinct))
            edge = MAX_OCTAVES * BINS_PER_OCTAVE
            bins = np.where(pair > 0, np.clip(np.rint(octaves * BINS_PER_OCTAVE), 1 - edge, edge), -edge)
            key, n = np.unique(_bucket(context) * 4 * edge + bins.astype(np.int64) + edge, return_counts=True)
            out = {
                "bucket": pa.array(key // (4 * edge), pa.int32()),
                "bin": pa.array(key % (4 * edge) - edge, pa.int32()),
                "n": pa.array(n, pa.int64()),
            }
        return pa.table(out)

    return ratios


def learn_weights(bucket: np.ndarray, bins: np.ndarray, n: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The bigram's weight per context bucket by expectation-maximisation; a bucket without held-out
    bigrams keeps one half."""
    edge = MAX_OCTAVES * BINS_PER_OCTAVE
    ratio = np.where(bins > -edge, np.exp2(bins / BINS_PER_OCTAVE), 0.0)
    weights = np.full(64, 0.5)
    seen = np.bincount(bucket, n, 64)
    change = 1.0
    while change > tolerance:
        w = weights[bucket]
        share = np.bincount(bucket, n * w * ratio / (w * ratio + 1 - w), 64)
        # One imagined event for either side keeps every weight inside (0, 1).
        new = (share + 0.5) / (seen + 1)
        change = np.abs(new - weights).max()
        weights = new
    return weights


def _score(total: int, distinct: int, weights: np.ndarray):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        n = docs.num_rows
        if n:
            bounds, own, context, pair = _looked_up(docs, answers, "counts")
            base = _unigram(own, total, distinct)
            weight = np.where(context > 0, weights[_bucket(context)], 0.0)
            mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
            per_text = lambda x: np.add.reduceat(x, bounds[:-1])
        else:
            bounds, per_text, own, base, mixed = np.zeros(1, np.int64), lambda x: x, *[np.zeros(0)] * 3
        return pa.table(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "held_out": docs["held_out"],
                "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "n_known": pa.array(per_text((own > 0).astype(np.int64)).astype(np.int64)),
                "train_tokens": pa.array(np.full(n, total), pa.int64()),
                "base_score": pa.array(per_text(np.log10(base))),
                "score": pa.array(per_text(np.log10(mixed))),
            }
        )

    return score


def score_texts(docs: DataFrame, held_out: str, weight_fold: str, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model learned from part of them.

    ``held_out`` and ``weight_fold`` are SQL conditions: rows of the first are scored only, rows of
    the second teach the mixture weights as well as the final counts. Returns one row per document:
    doc_id, held_out, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (smoothed
    unigram) and score, both as log10 probability of the text.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    size = B.text_bytes(docs)
    n_blocks, ranges = B.block_count(size, block_bytes), 2 * B.range_count(size)
    out = F.coalesce(F.expr(held_out), F.lit(False))
    role = F.when(out, TEST).when(F.expr(weight_fold), WEIGHTS).otherwise(COUNTS)
    dealt = docs.select("doc_id", "text", out.alias("held_out"), role.alias("role"))
    # A block holds documents of one role only.
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) * 3 + F.col("role"))

    asked = dealt.groupBy("block").applyInArrow(_request(ranges), B.REQUESTS)
    answers = B.materialize(asked.groupBy("part").applyInArrow(_answer, ANSWERS), "ngram-counts")
    sizes = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct_tokens", "rest_tokens", "rest_distinct"))).first()

    fold = dealt.filter(F.col("role") == WEIGHTS).groupBy("block")
    own = answers.filter(F.col("role") == WEIGHTS).select("part", "block", "rest").groupBy("block")
    held = fold.cogroup(own).applyInArrow(_ratios(sizes[2], sizes[3]), "bucket int, bin int, n long")
    # At most 64 buckets of a few thousand bins each.
    table = np.array([tuple(r) for r in held.groupBy("bucket", "bin").agg(F.sum("n")).collect()], np.int64).reshape(-1, 3)
    weights = learn_weights(*table.T)

    counts = answers.select("part", "block", "counts").groupBy("block")
    return dealt.groupBy("block").cogroup(counts).applyInArrow(_score(sizes[0], sizes[1], weights), SCORES)


def run_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one in five, by checksum of its id, is kept out of the learning."""
    checksum = "crc32(cast(coalesce(cast(doc_id as string), '') as binary))"
    return score_texts(read_table(spark, root, "documents"), f"{checksum} % 5 = 1", f"floor({checksum} / 5) % 8 = 0")
