"""Secrets in texts: pattern candidates, with a random forest that removes false positives.

Long mixes of letters and digits may be keys, but also checksums, identifiers and placeholders; what is
assigned to a key word may be a password of any form, but also a plain word. A
forest learned from labelled findings judges each by its length, its character transitions, how much
of it dictionary words cover, where the text comes from and the words before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

TRAINING_FINDINGS = 20_000
THRESHOLD = 0.5
REDACTED = "[secret removed]"

# Words next to keys, words next to harmless look-alikes, and words common inside readable names.
KEY_WORDS = "token|secret|passw|api.?key|access.?key|credential|auth|bearer|private"
HARMLESS_WORDS = "sha|md5|commit|checksum|digest|hash|uuid|guid|build|version|revision|example|sample|dummy"
DICTIONARY = "the|and|for|name|user|test|example|sample|page|file|image|index|data|http|www|com|html|your|here|key|value|id|xxxx|0000|1234"

# Patterns of two groups: up to 40 characters of context (more with a long name), and the value.
# A value of 16 or more key characters with a digit among them; = only fills up its end.
_KEY = "[A-Za-z0-9+/_-]"
_LONG = rf"(?=[A-Za-z+/_-]*[0-9]){_KEY}{{16,}}={{0,2}}"
LONG_VALUE = rf"([^\n]{{0,40}}?)(?<!{_KEY})({_LONG})"
# Anything assigned to a key word: what stands in quotes, or else up to a space, without punctuation at the end.
_ASSIGNED = rf"(?i:{KEY_WORDS})[\w-]{{0,20}}[\"']?\s{{0,3}}(?:=>|:=|[=:])\s{{0,3}}(?i:(?:bearer|basic|token) )?[\"']?"
ASSIGNED_VALUE = rf"([^\n]{{0,40}}?{_ASSIGNED})((?<=\")[^\"\n]+|(?<=')[^'\n]+|(?<![\"'])[^\s\"']*[^\s\"'.,;)\]}}>])"

FEATURES = ["length", "transitions", "digits", "dictionary", "path", "key_words", "harmless_words", "assigned"]


def candidates(docs: DataFrame) -> DataFrame:
    """One row per distinct candidate of a text: doc_id, value, before (context) and path (source)."""
    text = F.col("text")

    def matches(pattern: str, sign: str) -> Column:
        groups = [F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (1, 2)]
        pairs = F.zip_with(*groups, lambda before, value: F.struct(value.alias("value"), before.alias("before")))
        return F.when(text.rlike(sign), pairs).otherwise(F.array().cast("array<struct<value:string,before:string>>"))

    both = F.array_union(matches(LONG_VALUE, _LONG), matches(ASSIGNED_VALUE, _ASSIGNED))
    return docs.select("doc_id", F.col("source").alias("path"), F.explode(both).alias("found")).select("doc_id", "found.*", "path")


def features(found: DataFrame) -> DataFrame:
    """Numeric columns named in ``FEATURES``; missing context or path counts as empty."""
    size = F.length("value").cast("double")
    before, path = F.lower(F.coalesce("before", F.lit(""))), F.lower(F.coalesce("path", F.lit("")))
    kinds = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return found.withColumns(
        {
            "length": size,
            "transitions": F.regexp_count("value", F.lit(kinds)) / size,
            "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
            "dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), DICTIONARY, "")) / size,
            "path": path.rlike("test|example|doc|sample").cast("double"),
            "key_words": before.rlike(rf"(?:{KEY_WORDS})[\w-]*[^\n]{{0,12}}$").cast("double"),
            "harmless_words": before.rlike(rf"(?:{HARMLESS_WORDS})[^\n]{{0,12}}$").cast("double"),
            "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
        }
    )


def starter_findings(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Labelled findings to begin with, where no reviewed ones exist: random values in the contexts
    that keys and their look-alikes are written in."""
    contexts = [
        ('token = "', 1, 0), ("api_key: ", 1, 0), ('password="', 1, 0), ("secret=", 1, 1), ("Authorization: Bearer ", 1, 1),
        ("commit ", 0, 0), ("sha256: ", 0, 0), ("see build ", 0, 1), ("checksum = ", 0, 0), ("of the ", 0, 2), ('token = "', 0, 2), ("id=", 0, 3),
        ('password = "', 1, 4), ("DB_PASSWORD=", 1, 5), ("API_KEY=", 1, 6), ("author: ", 0, 7), ("password: ", 0, 7), ('token = "', 0, 7), ("secret=", 0, 7),
    ]
    rows = ", ".join(f"named_struct('before', '{b}', 'is_secret', {y}, 'form', {f})" for b, y, f in contexts)
    base = spark.range(n).selectExpr("id", f"get(array({rows}), cast(id % {len(contexts)} as int)) c", "sha2(cast(id as string), 256) h")
    turn = f"cast(id div {len(contexts)} as int)"
    plain = "required string none null true false optional yes Smith unknown invalid missing changed Miller undefined process.env.TOKEN self.token password".split()
    value = (
        f"case c.form when 0 then left(h, 32 + 8 * ({turn} % 5)) when 1 then left(base64(unhex(h)), 24 + {turn} % 16)"
        # Short passwords, passwords with signs, keys without digits, and plain words.
        f" when 4 then concat(left(translate(h, '0123456789', 'ghkmnprstw'), 3 + {turn} % 5), id % 10, substr(translate(h, '0123456789', 'ghkmnprstw'), 20, {turn} % 4))"
        f" when 5 then left(translate(base64(unhex(h)), '+/048', '!@$.#'), 7 + {turn} % 12)"
        f" when 6 then left(translate(base64(unhex(h)), '0123456789+/=', 'qWjXkZvBnMpRt'), 16 + {turn} % 20)"
        f" when 7 then get(array({', '.join(map(repr, plain))}), {turn} % {len(plain)})"
        " when 2 then concat('your-example-key-here-', left(h, 4)) else concat_ws('-', left(h, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 12)) end"
    )
    return base.selectExpr(f"{value} as value", "c.before", "if(id % 7 = 0, 'docs', 'web') as path", "c.is_secret")


def learn(findings: DataFrame, seed: int = 5) -> PipelineModel:
    """A forest from labelled findings (value, before, path, is_secret). At most
    ``TRAINING_FINDINGS`` of them are used, chosen by hash."""
    sample = findings.filter("value is not null and is_secret in (0, 1)").orderBy(F.xxhash64("value", "before")).limit(TRAINING_FINDINGS)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=30, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(features(sample))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Secrets in all texts: doc_id, value and probability, one row per document and value.

    ``docs`` has doc_id, text and source; ``findings`` teaches the forest. NULL and empty texts hold
    no secrets; repeated rows are reported once; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = learn(starter_findings(spark) if findings is None else findings)
    judged = model.transform(features(candidates(docs.select("doc_id", "text", "source"))))
    judged = judged.withColumn("p", vector_to_array("probability")[1]).filter(F.col("p") >= threshold)
    return judged.groupBy("doc_id", "value").agg(F.max("p").alias("probability"))


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, root, "documents"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Corpus stage: every secret is replaced by a fixed note; all documents stay."""
    by_length = F.sort_array(F.collect_list(F.struct(F.length("value"), "value")), asc=False)["value"]
    found = find_secrets(docs).groupBy("doc_id").agg(by_length.alias("found"))
    # The row travels as one value, so that its column names cannot clash.
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(found, F.col("row.doc_id").eqNullSafe(found["doc_id"]), "left").select("row", "found")
    # All in one pass, the longest first. Short values go only where they stand alone, not inside other words.
    quoted = "concat('\\\\Q', replace(v, '\\\\E', '\\\\E\\\\\\\\E\\\\Q'), '\\\\E')"
    alone = f"if(length(v) < 16, concat('(?<![\\\\p{{L}}\\\\p{{N}}])', {quoted}, '(?![\\\\p{{L}}\\\\p{{N}}])'), {quoted})"
    text = F.expr(f"regexp_replace(row.text, array_join(transform(found, v -> {alone}), '|'), '{REDACTED}')")
    clean = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("found").isNull(), F.col("row")).otherwise(clean).alias("row")).select("row.*")
