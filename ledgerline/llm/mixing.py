"""Mixing sources to target weights with a low-discrepancy schedule.

A training run reads slots one after another. Slot k belongs to the source in whose share of [0, 1)
the k-th van der Corput point falls, so every stretch of the run, short or long, holds the sources
close to their weights. Each source's documents, in shuffled order, form one stream of words; the
slots of a source take equal blocks of its stream in turn, and start again at its end when the
target exceeds the source (up to ``max_passes`` times).

Positions come from per-bucket totals, so that no window or task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import materialize
from ledgerline.llm.text import slices, words
from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

SLOT_WORDS = 512
WEIGHTS = (5, 2, 1)
CELLS = 4096
CHUNK = 1 << 16

# Words end where ``text.words`` ends them.
_GAP, _WORD = r"[ \t\n\x0B\f\r]", r"[^ \t\n\x0B\f\r]"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(words(part).bounds) for part in slices(batch["text"], lower=False)]
        size = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], size], ["doc_id", "source", "size"])


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = 3) -> DataFrame:
    """Target words per source: all words shared by weight, none above ``max_passes`` times its size.

    Sources in code-point order, NULL last, get the weights in turn. Returns src (that order),
    source, source_size and target, one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("src") % len(weights) + 1).cast("int")).cast("double")
    totals = totals.withColumn("src", F.row_number().over(order) - 1).withColumn("weight", weight)
    totals = totals.withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    # With the k sources of least cap per weight at their caps, the others get level * weight. The
    # right k is the one with the highest level.
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "src").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    totals = totals.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return totals.select("src", "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _slots(spark: SparkSession, targets: DataFrame, slot_words: int) -> DataFrame:
    """The schedule: slot, src and rank (how many slots the source had before)."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    n = int(-(-total // slot_words))
    every, before = Window.partitionBy(F.lit(0)), Window.orderBy("src").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.filter("target >= 1").withColumn("high", F.sum("target").over(before) / F.sum("target").over(every))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("src")), F.lit(0.0)))
    last = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    shares = shares.select("src", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last)).alias("cell"))
    point = F.conv(F.reverse(F.lpad(F.bin("id"), 52, "0")), 2, 10).cast("double") / float(1 << 52)
    slots = spark.range(n).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS))
    slots = slots.join(shares, "cell").filter("point >= low and point < high").select("slot", "src")
    # A source whose share no point met gets one slot at the end.
    missed = targets.filter("target >= 1").join(slots.select("src").distinct(), "src", "left_anti")
    slots = slots.union(missed.select((F.lit(n) + F.col("src")).alias("slot"), "src"))
    slots = slots.withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    counts = slots.groupBy("src", "chunk").agg(F.count("*").alias("own"))
    earlier = Window.partitionBy("src").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("base", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("src", "chunk").orderBy("slot")) - 1
    return slots.withColumn("rank", rank).join(counts, ["src", "chunk"]).select("slot", "src", (F.col("rank") + F.col("base")).alias("rank"))


def _streams(sized: DataFrame, seed: int) -> DataFrame:
    """Each document's first word position in its source's shuffled stream, as column ``at``."""
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = sized.withColumn("key", key).withColumn("bucket", F.shiftright("key", 52))
    totals = sized.groupBy("src", "bucket").agg(F.sum("size").alias("own"))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("base", F.coalesce(F.sum("own").over(earlier("src").orderBy("bucket")), F.lit(0)))
    inside = F.coalesce(F.sum("size").over(earlier("src", "bucket").orderBy("key", "doc_id", "size")), F.lit(0))
    sized = sized.withColumn("inside", inside).join(totals.drop("own"), ["src", "bucket"])
    return sized.withColumn("at", F.col("base") + F.col("inside")).drop("key", "bucket", "inside", "base")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = 3, slot_words: int = SLOT_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents (doc_id, source, text).

    Returns two tables. The first has one row per document: doc_id, source, size (words), at (its
    place in the shuffled stream), source_size and target. The second is the schedule: slot, src,
    doc_id, at, size, from_word and to_word, in words of the document. Texts without words are never
    scheduled; a NULL source is a source of its own; repeated rows count each; an empty table gives
    empty results. Equal input and seed give equal results.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    typed = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    sized = materialize(typed.mapInArrow(_count_words, "doc_id long, source string, size long"), "sizes")
    targets = materialize(source_targets(sized, weights, max_passes), "targets")
    slots = materialize(_slots(spark, targets, slot_words), "slots")
    own = targets.join(slots.groupBy("src").agg(F.count("*").alias("n")), "src", "left")
    own = own.withColumn("words", F.round("target").cast("long"))
    placed = sized.join(own, sized["source"].eqNullSafe(own["source"])).drop(own["source"])
    placed = materialize(_streams(placed, seed), "streams")

    # The source's words are dealt to its n slots as evenly as whole words allow: the first
    # `more` slots take one word more than the others.
    floor, more = F.floor(F.col("words") / F.col("n")), F.col("words") % F.col("n")

    def slot_at(word: Column) -> Column:
        edge = more * (floor + 1)
        return F.when(word < edge, F.floor(word / (floor + 1))).otherwise(more + F.floor((word - edge) / F.greatest(floor, F.lit(1))))

    passes = F.sequence(F.lit(0), F.lit(max_passes - 1))
    reads = placed.filter("size > 0 and n > 0").withColumn("pass", F.explode(passes))
    reads = reads.withColumn("low", F.col("at") + F.col("pass") * F.col("source_size"))
    reads = reads.withColumn("high", F.least(F.col("low") + F.col("size"), F.col("words"))).filter("low < high")
    reads = reads.withColumn("rank", F.explode(F.sequence(slot_at(F.col("low")), slot_at(F.col("high") - 1))))
    start = F.col("rank") * floor + F.least("rank", more)
    end = start + floor + F.when(F.col("rank") < more, 1).otherwise(0)
    reads = reads.withColumn("from_word", F.greatest("low", start) - F.col("low")).withColumn("to_word", F.least("high", end) - F.col("low"))
    schedule = reads.join(slots, ["src", "rank"]).select("slot", "src", "doc_id", "at", "size", "from_word", "to_word")
    return placed.select("doc_id", "source", "src", "size", "at", "source_size", "target"), schedule


def taken_words(placed: DataFrame, schedule: DataFrame) -> DataFrame:
    """How many words the schedule reads from each document, and in which slot it starts."""
    taken = schedule.groupBy("src", "at", "size").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.min("slot").alias("first_slot"))
    return placed.join(taken, ["src", "at", "size"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"
    )


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1 in turn."""
    return taken_words(*mix_sources(read_table(spark, root, "documents")))


def mix_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Corpus stage: the mix itself, one row per slot of the schedule and part of a document in it.

    ``text`` holds the words from ``from_word`` up to ``to_word`` with the white space behind them, and
    ``n_chars`` its length; a document that is read several times comes as often. Read by ``slot``, the
    rows have the target proportions from the start on. Input columns named slot, from_word or to_word are replaced.
    """
    placed, schedule = mix_sources(docs)
    # Rows that repeat a doc_id are told apart by source, size and number.
    alike = ["doc_id", "source", "size"]
    parts = schedule.groupBy("src", "doc_id", "at", "size").agg(F.collect_list(F.struct("slot", "from_word", "to_word")).alias("parts"))
    parts = parts.join(F.broadcast(placed.select("src", "source").distinct()), "src")
    parts = parts.withColumn("copy", F.row_number().over(Window.partitionBy(*alike).orderBy("at")))
    rows = docs.drop("slot", "from_word", "to_word")
    columns = rows.columns
    # The row travels as one value, so that its column names cannot clash.
    rows = rows.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"))
    rows = rows.withColumn("size", F.regexp_count("row.text", F.lit(rf"{_WORD}+")).cast("long"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*alike).orderBy(F.xxhash64("row.text"))))
    same = [rows[c].eqNullSafe(parts[c]) for c in (*alike, "copy")]
    both = rows.join(parts, same[0] & same[1] & same[2] & same[3]).select("row", "parts")
    # Each text is cut into words once, however many slots read it.
    both = both.withColumn("words", F.regexp_extract_all("row.text", F.lit(rf"{_WORD}+{_GAP}*"), F.lit(0)))
    text = "array_join(slice(words, int(p.from_word) + 1, int(p.to_word - p.from_word)), '')"
    cut = f"transform(parts, p -> struct(p.slot as slot, p.from_word as from_word, p.to_word as to_word, {text} as text))"
    both = both.select("row", F.explode(F.expr(cut)).alias("p"))
    own = {"text": F.col("p.text"), "n_chars": F.length("p.text").cast(docs.schema["n_chars"].dataType)}
    return both.select(*(own.get(c, F.col("row")[c]).alias(c) for c in columns), "p.slot", "p.from_word", "p.to_word")
