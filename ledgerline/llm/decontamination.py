"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by typed placeholders. Windows of
template words are hashed on both sides and joined, and so are windows of the plain words, as names are
not told from other words where all letters are small or capital. Where windows meet, the fillers are compared slot
by slot: a re-parameterised question swaps one filler for another throughout, so a filler of the
benchmark that answers to several in the document is a chance match of templates. A document may hold
a question several times; each occurrence is compared on its own, and one that agrees is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import materialize
from ledgerline.sources.tables import read_table

WINDOW = 8
BROADCAST_WINDOWS = 500_000

# Units that may follow a number, in lower case.
UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs oz ml l litre litres liter liters gallon gallons "
    "s sec second seconds min minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros pound pounds cent cents degree degrees mph kmh"
).split()


# Capitals are tested before what stands in front of them, as few characters are capitals.
_NAME = r"\p{Lu}(?<=[^.!?\s]\s{1,3}\p{Lu})\p{Ll}+"
_NUMBER = r"\d[\d.,]*"
_UNIT = rf"(0\s+)(?:{'|'.join(UNITS)})\b"


def _templates(texts: DataFrame) -> DataFrame:
    """Columns ``t``, the words of the template, and ``w``, the plain words in lower case. Placeholders
    are 0 (number), 1 (unit) and U+0002 (name), and stand where the filler stood."""
    text = F.regexp_replace("text", _NAME, "2")
    text = F.regexp_replace(F.lower(text), r"2(?<![\p{L}\d]2)(?![\p{L}\d])", "\u0002")
    text = F.regexp_replace(text, _NUMBER, "0")
    text = F.regexp_replace(text, _UNIT, "$11")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\s\x02]+", "")
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s]+", "")
    return texts.withColumns({"t": F.split(F.trim(text), r"\s+"), "w": F.split(F.trim(plain), r"\s+")})


_PLACEHOLDERS = "('0', '1', '\u0002')"


def _hash(words: str, first: str, length: int) -> str:
    """Hash of ``length`` words of an array from the place ``first`` on."""
    return f"xxhash64({', '.join(f'xxhash64(get({words}, {first} + {k}))' for k in range(length))})"


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """One row per distinct template window of an item: item_id, item_at (word position), length and
    windows (hashes of the template and of the plain words).

    An item shorter than a window is one window of its own length; if it is all placeholders, only its
    plain words count, as its template would be met everywhere.
    """
    cut = _templates(items).withColumn("length", F.least(F.size("t"), F.lit(window)))
    either = []
    for n in range(1, window + 1):
        template = _hash("t", "i", n) if n == window else f"if(forall(t, x -> x in {_PLACEHOLDERS}), {_hash('w', 'i', n)}, {_hash('t', 'i', n)})"
        either.append(f"when {n} then transform(slice(t, 1, size(t) - {n - 1}), (x, i) -> struct({template} as template, {_hash('w', 'i', n)} as plain))")
    cut = cut.select("item_id", "length", F.posexplode(F.expr(f"case length {' '.join(either)} end")).alias("item_at", "x"))
    first = cut.groupBy("item_id", "length", "x.template").agg(F.min(F.struct("item_at", "x.plain")).alias("f"))
    return first.select("item_id", "f.item_at", "length", F.array_distinct(F.array("template", "f.plain")).alias("windows"))


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows of each of the ``lengths``, of template words and, where they differ, of plain words:
    doc_id, at (word position), window (hash), length and fillers (what stands at each placeholder, or NULL), so
    that no text is read again for the fillers of a hit."""
    texts = _templates(docs).withColumn("h", F.expr("transform(t, x -> xxhash64(x))"))
    texts = texts.withColumn("f", F.expr(f"transform(t, (x, i) -> if(x in {_PLACEHOLDERS}, get(w, i), null))"))
    # Where the two forms differ: few places, so that few windows are hashed twice.
    texts = texts.withColumn("d", F.expr("if(t = w, array(), filter(transform(t, (x, i) -> if(x = get(w, i), null, i)), i -> i is not null))"))
    spans = []
    for n in lengths:
        each = ", ".join(f"get(h, i + {k})" for k in range(n))
        spans.append(f"transform(slice(h, 1, greatest(size(h) - {n - 1}, 0)), (x, i) -> struct(i as at, xxhash64({each}) as window, {n} as length, slice(f, i + 1, {n}) as fillers))")
        # Each window over a differing place once: those that begin behind the place before.
        start = f"greatest(p - {n - 1}, coalesce(get(d, j - 1) + 1, 0), 0)"
        starts = f"flatten(transform(d, (p, j) -> if({start} > size(w) - {n}, array(), sequence({start}, least(p, size(w) - {n})))))"
        spans.append(f"transform({starts}, i -> struct(i as at, {_hash('w', 'i', n)} as window, {n} as length, cast(null as array<string>) as fillers))")
    return texts.select("doc_id", F.explode(F.expr(f"concat({', '.join(spans)})")).alias("x")).select("doc_id", "x.*")


def _fillers_at(items: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Fillers of the items' windows in ``places`` (item_id, item_at), by position in the window; NULL for words that the template keeps."""
    wanted = places.groupBy("item_id").agg(F.collect_set("item_at").alias("places"))
    word = f"if(get(t, a + i) in {_PLACEHOLDERS}, get(w, a + i), null)"
    slots = f"transform(places, a -> struct(a as item_at, transform(sequence(0, {window - 1}), i -> {word}) as old))"
    return _templates(items.join(wanted, "item_id")).select("item_id", F.explode(F.expr(slots)).alias("s")).select("item_id", "s.*")


def _occurrences(hits: DataFrame) -> DataFrame:
    """Hits by the occurrence of the item that they may belong to (column ``part``).

    Windows of one occurrence lie as far apart as in the item, but for inserted or missing words. So
    hits are grouped by their shift against the item, in overlapping ranges narrower than the item, which no two
    separate copies share; NULL is the whole document, for copies with long insertions. Where a
    window has several places in a group, the one whose shift most windows have stands for it.
    """
    half = F.greatest(F.floor(F.col("item_words") / 2), F.lit(1))
    hits = hits.withColumn("shift", F.col("at") - F.col("item_at")).withColumn("range", F.floor(F.col("shift") / half))
    hits = hits.withColumn("part", F.explode(F.array("range", F.col("range") - 1, F.lit(None).cast("long"))))
    alike = F.count("*").over(Window.partitionBy("doc_id", "item_id", "part", "shift"))
    hits = hits.withColumn("alike", alike).groupBy("doc_id", "item_id", "item_windows", "part", "item_at")
    return hits.agg(F.max(F.struct("alike", (-F.col("at")).alias("back"))).alias("p")).withColumn("at", -F.col("p.back")).drop("p")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items, one row per pair.

    An item counts as found when at least ``least_share`` of its windows are in one occurrence with
    consistent fillers. Returns doc_id, item_id, windows (found), item_windows and exact (no filler
    was changed). NULL and empty texts match nothing; repeated rows count once; an item of fewer words
    than a window counts wherever all its words stand together. Other columns are ignored.
    """
    some = F.trim("text") != ""
    benchmark = benchmark.filter(some & F.col("item_id").isNotNull()).select("item_id", "text").dropDuplicates(["item_id"])
    docs = docs.filter(some & F.col("doc_id").isNotNull()).select("doc_id", "text")
    items = materialize(_item_windows(benchmark, window), "benchmark-windows")
    # At most as many lengths as a window has words.
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [window]
    sizes = items.groupBy("item_id").agg(F.count("*").alias("item_windows"), F.max(F.col("item_at") + F.col("length")).alias("item_words"))
    # The last form is that of the plain words.
    known = items.select("item_id", "item_at", "length", F.element_at("windows", -1).alias("words"), F.explode("windows").alias("window"))
    known = known.withColumn("plain", F.col("window") == F.col("words")).drop("words")
    known = F.broadcast(known) if items.count() <= BROADCAST_WINDOWS else known
    hits = _document_windows(docs, lengths).join(known, ["window", "length"])
    # Written before it is counted, so that the texts are cut into windows once. Where the plain words agree, so do the fillers.
    hits = hits.groupBy("doc_id", "item_id", "item_at", "at").agg(F.max("plain").alias("plain"), F.max("fillers").alias("fillers"))
    hits = found = materialize(hits, "window-hits")
    enough = F.col("windows") >= F.lit(least_share) * F.col("item_windows")
    counts = hits.groupBy("doc_id", "item_id").agg(F.countDistinct("item_at").alias("windows")).join(sizes, "item_id")
    # Hits shrink to about a byte a row in Parquet. By file size they pass for a table to broadcast, which the driver cannot hold.
    hits = _occurrences(hits.drop("plain", "fillers").join(counts.filter(enough).drop("windows").hint("merge"), ["doc_id", "item_id"]))
    hits = hits.withColumn("windows", F.count("*").over(Window.partitionBy("doc_id", "item_id", "part"))).filter(enough)
    hits = materialize(hits, "benchmark-hits")

    old = _fillers_at(benchmark, hits.select("item_id", "item_at"), window)
    both = hits.join(found.hint("merge"), ["doc_id", "item_id", "item_at", "at"]).join(old, ["item_id", "item_at"])
    both = both.withColumn("new", F.when(F.col("plain"), F.col("old")).otherwise(F.col("fillers")))
    occurrence = ["doc_id", "item_id", "part", "windows", "item_windows"]
    pairs = both.select(*occurrence, F.explode(F.arrays_zip("old", "new")).alias("p"))
    # One row per filler of the item (NULL: words outside slots) with how many fillers answer to it.
    answers = pairs.groupBy(*occurrence, "p.old").agg(F.countDistinct("p.new").alias("n"), F.max(F.col("p.old") != F.col("p.new")).alias("changed"))
    steady = F.avg(F.when(F.col("old").isNotNull(), (F.col("n") == 1).cast("double"))).alias("steady")
    leaks = answers.groupBy(*occurrence).agg(steady, (~F.coalesce(F.max("changed"), F.lit(False))).alias("exact"))
    # One filler in five may differ, as typing errors do.
    leaks = leaks.filter("coalesce(steady, 1.0) >= 0.8")
    # The fullest occurrence stands for the pair.
    best = leaks.groupBy("doc_id", "item_id", "item_windows").agg(F.max(F.struct("windows", "exact")).alias("b"))
    return best.select("doc_id", "item_id", "b.windows", "item_windows", "b.exact")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Corpus stage: documents that hold a benchmark item go."""
    leaks = find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    # Leaks grow with the corpus, so their ids meet the documents on the executors, not in a broadcast.
    return docs.join(leaks.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
