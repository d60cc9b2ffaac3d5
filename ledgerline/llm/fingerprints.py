"""Order MinHash fingerprints, whose likeness follows edit distance rather than shared vocabulary.

The k-word runs of a text (k-mers) are numbered by occurrence, so that repeats count. Hashes of
(k-mer, occurrence) fall into a fixed number of bins; in each bin the two smallest are selected, put
back into text order and hashed together. Moving a passage changes the order within bins, and so the
signature, which a plain MinHash does not see. Words end at white space; a run without any that is
longer than ``LONGEST_WORD``, as in scripts without spaces, counts as overlapping pieces, one from each
character on. All of it runs on array columns, one row per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import materialize
from ledgerline.sources.tables import read_table

BINS = 32
LONGEST_WORD = 32
PIECE = 6

_GAP, _INK = r"[\s\p{Z}]", r"[^\s\p{Z}]"
_WORD = rf"(?<!{_INK}){_INK}{{1,{LONGEST_WORD}}}+(?!{_INK})"
# A word is passed over as a whole, a longer run by one character at a time.
_WORDS = rf"(?=({_WORD}|{_INK}{{1,{PIECE}}}))(?:{_WORD}|{_INK})"
_LONG = rf"(?<!{_INK}){_INK}{{{LONGEST_WORD + 1}}}"

# Steps over one array column each. `t` is the text; a step may use the ones before it. Hashes keep
# their high 40 bits and carry a word position in the low 24, so that arrays of plain numbers sort.
_LOW = (1 << 24) - 1
_STEPS = {
    "w": f"if(t rlike r'{_LONG}', regexp_extract_all(t, r'{_WORDS}', 1), split(t, r'{_GAP}+'))".replace("{", "{{").replace("}", "}}"),
    # k-mers of two words; the last word stands alone.
    "m": f"sort_array(transform(w, (x, i) -> (xxhash64(x, get(w, i + 1)) & ~{_LOW}L) | i))",
    # Where runs of equal k-mers start in that order.
    "r": "filter(transform(m, (e, i) -> if(shiftright(e, 24) = shiftright(get(m, i - 1), 24), -1, i)), i -> i >= 0)",
    # The hash of k-mer and occurrence number.
    "o": "sort_array(flatten(transform(r, (s, j) -> transform(sequence(s, coalesce(get(r, j + 1), size(m)) - 1), q ->"
    f" (xxhash64(shiftright(get(m, q), 24), q - s) & ~{_LOW}L) | (get(m, q) & {_LOW}L)))))",
    # The two smallest of each bin; the top bits are the bin.
    "k": "filter(o, (e, i) -> i < 2 or shiftright(get(o, i - 2), {top}) <> shiftright(e, {top}))",
    # In text order, hashed together; a bin with one k-mer has that alone.
    "s": "filter(transform(k, (e, i) -> case when shiftright(get(k, i - 1), {top}) = shiftright(e, {top}) then null"
    " else struct(shiftright(e, {top}) as b, case"
    " when coalesce(shiftright(get(k, i + 1), {top}) <> shiftright(e, {top}), true) then xxhash64(shiftright(e, 24))"
    f" when (get(k, i + 1) & {_LOW}L) > (e & {_LOW}L) then xxhash64(shiftright(e, 24), shiftright(get(k, i + 1), 24))"
    " else xxhash64(shiftright(get(k, i + 1), 24), shiftright(e, 24)) end as h) end), e -> e is not null)",
}


def fingerprints(texts: DataFrame, text: str, into: str, bins: int = BINS) -> DataFrame:
    """``texts`` with column ``into``: the signature of column ``text``.

    It lists, for every bin that k-mers fell into (a power of two in number), the bin and eight hexadecimal digits, as in
    ``0:1f2e3d4c 5:...``. NULL counts as an empty text, which has one empty word, so that every text
    has a signature; equal texts have equal ones.
    """
    given, top = texts.columns, 65 - bins.bit_length()
    texts = texts.withColumn("t", F.coalesce(F.col(text), F.lit("")))
    for name, step in _STEPS.items():
        texts = texts.withColumn(name, F.expr(step.format(top=top)))
    digits = "transform(s, e -> concat(e.b, ':', right(lpad(hex(e.h), 16, '0'), 8)))"
    return texts.select(*given, F.expr(f"array_join({digits}, ' ')").alias(into))


def likeness(one: str, other: str) -> Column:
    """Share of the bins filled by either text whose hashes agree, 0 to 1."""
    a, b = F.split(one, " "), F.split(other, " ")
    bins = lambda x: F.transform(x, lambda e: F.substring_index(e, ":", 1))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def following(ids: DataFrame) -> DataFrame:
    """Each doc_id with the next smaller one (``next_id``); the smallest is followed by the largest.

    The ids are cut into ranges; only one row per range is looked at together.
    """
    spark = ids.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ids.select("doc_id", "n_chars").repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, "id-ranges")
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    # One row per range.
    tops = tops.select("part", F.lag("top").over(Window.orderBy("part")).alias("below"), F.max("top").over(Window.partitionBy(F.lit(0))).alias("largest"))
    own = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.col("doc_id").desc()))
    return ranged.withColumn("next_id", own).join(tops, "part").select("doc_id", "n_chars", F.coalesce("next_id", "below", "largest").alias("next_id"))


def fingerprint_edits(docs: DataFrame, bins: int = BINS) -> DataFrame:
    """Fingerprints of all texts and of an edited form of each: the last half of its characters
    replaced by as many from the start of the next document, in descending doc_id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the likeness of the
    text's fingerprint to that of the edited text (near_edited) and of the next document
    (near_next). NULL texts count as empty. Of rows that repeat a doc_id the one with the longest
    text stands for it; rows without doc_id are left out, as they have no place in the order.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.length("text").desc(), "text"))
    texts = texts.withColumn("row", first).filter("row = 1").drop("row")
    own = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("n_chars", F.length("text"))
    own = fingerprints(own, "text", "fingerprint", bins).groupBy("doc_id").agg(F.max(F.struct("n_chars", "fingerprint")).alias("x"))
    own = materialize(own.select("doc_id", F.col("x.n_chars").cast("long").alias("n_chars"), "x.fingerprint"), "fingerprints")
    order = materialize(following(own.select("doc_id", "n_chars")), "order")

    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("prior_id"), half.alias("half"))
    heads = texts.join(wanted, "doc_id").select(F.col("prior_id").alias("doc_id"), "half", F.expr("left(text, half)").alias("head"))
    edited = texts.join(heads, "doc_id").select("doc_id", F.concat(F.expr("left(text, length(text) - half)"), "head").alias("edited"))
    edited = edited.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    edited = fingerprints(edited, "edited", "edited_fingerprint", bins).drop("edited")

    following_one = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    known = own.join(order.select("doc_id", "next_id"), "doc_id").join(following_one, "next_id")
    return edited.join(known, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def run_edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced forms."""
    return fingerprint_edits(read_table(spark, root, "documents"))
