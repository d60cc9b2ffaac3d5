"""Toxicity scores from a small bidirectional gated recurrent network with attention.

The network reads overlapping windows of words; a text's score is that of its most toxic window.
Each word enters with word and character evidence: how much more often the word, and the character
triples in it, occur in toxic than in clean training texts (smoothed log odds in fixed-size hashed
tables). Recurrence and attention decide what the evidence means in its surroundings.

Evidence tables and weights are learned with NumPy from a bounded sample of labelled texts, then
applied to every window of every text in batches on the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import Slice, prefix_hashes, slices, span_hashes, words
from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

SAMPLE_PER_LABEL = 2000
WINDOW, STRIDE = 64, 48
HIDDEN = 6
INPUTS = 3
WORD_BITS, TRIPLE_BITS = 20, 18
PRIOR_TEXTS = 10.0
SLICE = 1 << 20

_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


class Ids:
    """Hashed ids of the words of a slice and of the character triples in them."""

    def __init__(self, part: Slice) -> None:
        found = words(part, _GAPS)
        sums = prefix_hashes(part.data)
        self.bounds = found.bounds
        self.words = (span_hashes(sums, found.starts, found.ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        data = np.concatenate([part.data, np.zeros(2, np.uint8)]).astype(np.int64)
        triple = (data[:-2] * 65599 + data[1:-1] * 2654435 + data[2:] * 40503) * 2654435761 >> 11
        self.triples = triple & ((1 << TRIPLE_BITS) - 1)
        self.starts = found.starts
        self.ends = np.maximum(found.ends - 2, found.starts + 1)

    def inputs(self, word_odds: np.ndarray, triple_odds: np.ndarray) -> np.ndarray:
        """Word evidence, and the largest and mean character evidence, per word."""
        if not len(self.words):
            return np.zeros((0, INPUTS), np.float32)
        odds = np.append(triple_odds[self.triples], np.float32(0))
        edges = np.column_stack([self.starts, self.ends]).ravel()
        mean = np.add.reduceat(odds, edges)[::2] / (self.ends - self.starts)
        return np.column_stack([word_odds[self.words], np.maximum.reduceat(odds, edges)[::2], mean]).astype(np.float32)


def _windows(inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Time-major windows (time, window, input), their masks, and each text's first window."""
    n = np.diff(bounds)
    many = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    first = np.cumsum(many) - many
    start = np.repeat(bounds[:-1] - first * STRIDE, many) + np.arange(many.sum()) * STRIDE
    at = start[None, :] + np.arange(WINDOW)[:, None]
    mask = at < np.repeat(bounds[1:], many)[None, :]
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return padded[np.where(mask, at, len(inputs))], mask.astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent layers, one per direction, attention pooling and a logistic output."""

    def __init__(self, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        h = HIDDEN
        shapes = {"x": (2, INPUTS, 3 * h), "h": (2, h, 3 * h), "b": (2, 1, 3 * h), "attend": (2 * h,), "out": (2 * h,), "bias": (1,)}
        self.p = {k: (draw.normal(0, 0.3, s) if k != "b" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: int, keep: list | None) -> np.ndarray:
        h, out = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        wx, wh, b = self.p["x"][way], self.p["h"][way], self.p["b"][way]
        for t in range(len(x)) if way == 0 else reversed(range(len(x))):
            gx, gh = x[t] @ wx + b, h @ wh
            zr = _sigmoid(gx[:, : 2 * HIDDEN] + gh[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gx[:, 2 * HIDDEN :] + r * gh[:, 2 * HIDDEN :])
            step = mask[t][:, None] * (1 - z)
            if keep is not None:
                keep.append((t, h, z, r, new, gh[:, 2 * HIDDEN :]))
            h = h + step * (new - h)
            out[t] = h
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: tuple[list, list] | None = None):
        states = np.concatenate([self._run(x, mask, way, keep and keep[way]) for way in (0, 1)], axis=2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], states, weight, pooled

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        keep: tuple[list, list] = ([], [])
        logit, states, weight, pooled = self.forward(x, mask, keep)
        d = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        for way in (0, 1):
            wh = self.p["h"][way]
            d_next = np.zeros_like(pooled[:, :HIDDEN])
            for t, h, z, r, new, inner in reversed(keep[way]):
                d_h = d_next + d_states[t][:, way * HIDDEN : (way + 1) * HIDDEN]
                on = mask[t][:, None]
                d_new = d_h * on * (1 - z) * (1 - new * new)
                d_z = d_h * on * (h - new) * z * (1 - z)
                d_r = d_new * inner * r * (1 - r)
                d_x = np.concatenate([d_z, d_r, d_new], axis=1)
                d_g = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g["x"][way] += x[t].T @ d_x
                g["b"][way] += d_x.sum(axis=0)
                g["h"][way] += h.T @ d_g
                d_next = d_h * (1 - on * (1 - z)) + d_g @ wh.T
        return g


class Model:
    """Evidence tables and network; ``score`` gives one probability per text of a slice."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, prior: float, epochs: int = 30, seed: int = 1) -> None:
        """Learn from sampled texts; ``prior`` is the share of toxic texts among all labelled ones."""
        parts = [Ids(part) for part in slices(texts, SLICE)]
        docs = [(ids, a, b) for ids in parts for a, b in zip(ids.bounds[:-1], ids.bounds[1:], strict=True)]
        own_words = [np.unique(ids.words[a:b]) for ids, a, b in docs]
        own_triples = [np.unique(self._triples(ids, a, b)) for ids, a, b in docs]
        self.totals = np.bincount(labels, minlength=2).astype(np.float64)
        word_counts = self._counts(own_words, labels, WORD_BITS)
        triple_counts = self._counts(own_triples, labels, TRIPLE_BITS)
        self.word_odds, self.triple_odds = self._odds(word_counts), self._odds(triple_counts)
        # A text's own words must not speak for its label, so its evidence leaves it out.
        inputs, bounds, word_odds, triple_odds = [], [0], self.word_odds.copy(), self.triple_odds.copy()
        for (ids, a, b), label, w, t in zip(docs, labels, own_words, own_triples, strict=True):
            for odds, counts, own in ((word_odds, word_counts, w), (triple_odds, triple_counts, t)):
                less = counts[:, own].copy()
                less[label] -= 1
                odds[own] = self._odds(less)
            inputs.append(self._rows(ids, a, b, word_odds, triple_odds))
            bounds.append(bounds[-1] + b - a)
            word_odds[w], triple_odds[t] = self.word_odds[w], self.triple_odds[t]
        x, mask, first = _windows(np.concatenate(inputs), np.array(bounds)) if inputs else (None, None, None)
        self.network = Network(seed)
        share = labels.mean() if len(labels) else 0.0
        self.shift = 0.0
        if 0 < share < 1:
            self._train(x, mask, first, labels, epochs, seed)
            self.shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))

    @staticmethod
    def _triples(ids: Ids, a: int, b: int) -> np.ndarray:
        return ids.triples[ids.starts[a] : ids.ends[b - 1]] if b > a else np.zeros(0, np.int64)

    @staticmethod
    def _rows(ids: Ids, a: int, b: int, word_odds: np.ndarray, triple_odds: np.ndarray) -> np.ndarray:
        part = object.__new__(Ids)
        part.words, part.triples, part.starts, part.ends = ids.words[a:b], ids.triples, ids.starts[a:b], ids.ends[a:b]
        if b > a:
            low = ids.starts[a]
            part.triples, part.starts, part.ends = ids.triples[low : ids.ends[b - 1]], part.starts - low, part.ends - low
        return part.inputs(word_odds, triple_odds)

    @staticmethod
    def _counts(own: list[np.ndarray], labels: np.ndarray, bits: int) -> np.ndarray:
        counts = np.zeros((2, 1 << bits))
        for ids, label in zip(own, labels, strict=True):
            counts[label, ids] += 1
        return counts

    def _odds(self, counts: np.ndarray) -> np.ndarray:
        """Log odds of toxic against clean texts, drawn to zero where few texts speak."""
        share = np.maximum(self.totals, 1) / max(self.totals.sum(), 1)
        clean, toxic = (counts[k] / share[k] + PRIOR_TEXTS for k in (0, 1))
        return np.log(toxic / clean).astype(np.float32)

    def _train(self, x: np.ndarray, mask: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int, seed: int) -> None:
        draw, rate, p = np.random.default_rng(seed), 0.02, self.network.p
        mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
        # Until the network can tell, a text is represented by its window of strongest word evidence.
        window_score = (x[:, :, 0] * mask).max(axis=0) + 1e-3 * x[:, :, 0].sum(axis=0)
        ends = np.append(first[1:], x.shape[1])
        for epoch in range(epochs):
            if epoch and epoch % 5 == 0:
                window_score = np.concatenate([self.network.forward(x[:, i : i + 4096], mask[:, i : i + 4096])[0] for i in range(0, x.shape[1], 4096)])
            chosen = np.array([a + int(window_score[a:b].argmax()) for a, b in zip(first, ends, strict=True)])
            order = draw.permutation(len(labels))
            for some in np.array_split(order, max(4, len(order) // 128)):
                if not len(some):
                    continue
                step += 1
                g = self.network.gradients(x[:, chosen[some]], mask[:, chosen[some]], labels[some])
                for k, v in g.items():
                    v = np.clip(v, -1, 1) + 1e-4 * p[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * v
                    square[k] = 0.99 * square[k] + 0.01 * v * v
                    move = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                    p[k] = (p[k] - move).astype(np.float32)

    def score(self, part: Slice) -> np.ndarray:
        ids = Ids(part)
        inputs = ids.inputs(self.word_odds, self.triple_odds)
        best, bounds = [], ids.bounds
        x, mask, first = _windows(inputs, bounds)
        logits = [self.network.forward(x[:, i : i + 4096], mask[:, i : i + 4096])[0] for i in range(0, x.shape[1], 4096)]
        best = np.maximum.reduceat(np.concatenate(logits), first)
        return _sigmoid(best.astype(np.float64) + self.shift)


def learn(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Learn from at most ``sample_per_label`` texts of either label, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; others are left out). Without both labels the model
    scores every text alike.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    mixed = F.xxhash64("doc_id")
    picked = [known.filter(F.col("toxic") == k).orderBy(mixed, "doc_id").limit(sample_per_label) for k in (0, 1)]
    # The sample's size is bounded by the parameter, and so is what is broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    total = sum(counts.values())
    prior = min(max(counts.get(1, 0) / total, 1e-3), 1 - 1e-3) if total else 0.5

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = Model(table["text"], np.array(table["toxic"].cast(pa.int64())), prior)
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # One task learns from the bounded sample; the driver only passes the model on.
    ensure_importable(docs.sparkSession)
    fitted = sample.withColumn("sample", F.lit(0)).groupBy("sample").applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else Model(pa.array([], pa.string()), np.zeros(0, np.int64), prior)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; a NULL text scores as an empty one."""
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in slices(batch["text"], SLICE)]
            score = pa.array(np.concatenate([np.zeros(0), *scores]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], score], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)"
THRESHOLD = 0.7


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; labels of one third, by checksum of the id, are never learned."""
    docs = read_table(spark, root, "documents")
    model = learn(docs, read_table(spark, root, "labels").filter(f"not {HELD_OUT}"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", predicted)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Corpus stage: documents scored 0.7 or more go."""
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(learn(docs, read_table(spark, root, "labels").filter(f"not {HELD_OUT}")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in slices(batch["text"], SLICE)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
