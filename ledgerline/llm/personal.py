"""Personal data in texts, judged by labelers that vote and a classifier that learns from their votes.

Patterns find candidates. Labelers look at each one's form, at lists of known names, prefixes and codes, and at
the words before it; each votes for personal data, against it, or not at all. Expectation-maximisation
estimates how reliable they are from how often they agree (Dawid & Skene 1979), and with that how likely each
pattern of votes is to mean personal data. A logistic regression learns these probabilities and decides.

E-mail addresses, IP addresses, card and phone numbers of valid form are always reported; the classifier adds to them.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.algebra import staged
from ledgerline.llm.blocks import materialize
from ledgerline.sources.tables import read_table

THRESHOLD = 0.8
BASE = ("email", "ip", "card", "phone")

# Common given names of the corpus's languages.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Thomas Mary Patricia Jennifer Linda Elizabeth Susan Sarah Emma "
    "Hans Peter Klaus Jürgen Wolfgang Ursula Monika Petra Sabine Anna Jean Pierre Michel Philippe Marie Nathalie Isabelle "
    "Sylvie Catherine José Antonio Manuel Francisco Juan Carmen María Josefa Isabel Ana"
).split()

# Patterns by kind. Possessive quantifiers and the tests of what stands before keep long runs of digits or letters linear;
# \G continues right behind the match before. Most of a text is ruled out by the first character of a value, so where that
# is a digit or a capital, it is looked at before what stands in front of it.
_LOCAL = "[A-Za-z0-9._%+-]"
_INITIALS = "".join(sorted({name[0] for name in GIVEN_NAMES}))
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?=[(0])(?<![\w+.-])(?:\([0-9]{3,5}\)\x20?|0[0-9]{2,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![\w-])",
    "iban": r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "national_id": r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "person": rf"(?=[{_INITIALS}])(?<!\w)(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}}\p{{Ll}}+",
}
# Characters that every value of a kind holds and most texts lack; finding them takes no regular expression.
NEEDED = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)

# Words shortly before a value that speak for each kind, and words that speak against any.
CONTEXTS = {
    "email": "mail|contact|write to|kontakt|correo|courriel", "ip": "ip|host|client|login|logged", "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|fax|whatsapp|contact", "local_phone": "call|phone|tel|mobile|fax|contact|handy|llame",
    "iban": "iban|account|konto|compte|cuenta", "national_id": "ssn|social security|tax", "person": "mr|mrs|ms|dr|dear|name|contact|herr|frau|sincerely|regards",
}
HARMLESS = "version|isbn|issn|order|invoice|figure|fig|page|part no|serial|build|example|chapter|saint|king"

# Known beginnings or endings: mail domains' ends, card issuers, country codes of phone numbers and bank accounts.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|uk|de|fr|es|eu|us|ca|ch|at|it)$", "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|3[068])",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", "iban": "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "person": ".",
}
# Addresses of private networks, tests and broadcasts, and numbers that are never given out.
NEVER = {"ip": r"^(?:0|10|127|192\.168|169\.254|255)\.", "national_id": "^(?:000|666|9)|-00-|-0000$"}

_CANDIDATE = "struct<kind:int,start:int,end:int,valid:boolean,votes:array<int>,size:int,gaps:int>"
VOTES = 4


def _luhn(digits: str) -> str:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    digit = f"cast(substr({digits}, -i, 1) as int)"
    return f"aggregate(sequence(1, length({digits})), 0L, (acc, i) -> acc + if(i % 2 = 1, {digit}, {digit} * 2 div 10 + {digit} * 2 % 10)) % 10 = 0"


def _valid(kind: str) -> str:
    digits = "regexp_replace(x.v, '[^0-9]', '')"
    return {
        "ip": "forall(split(x.v, '[.]'), p -> cast(p as double) <= 255)",
        "card": f"if(length({digits}) between 14 and 19, {_luhn(digits)}, false)",
        "phone": f"length({digits}) between 10 and 15",
    }.get(kind, "true")


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def _matches(kind: str) -> str:
    """All matches of a kind: value, start and the text shortly before. Starts follow from the lengths of what lies between."""
    pattern = _quoted(PATTERNS[kind])
    parts = f"zip_with(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0), (gap, v) -> struct(gap, v))"
    here = "struct(acc.at + length(x.gap) as start, x.v as v, lower(substring(x.gap, -25, 25)) as before)"
    step = f"if(x.v is null, acc, struct(acc.at + length(x.gap) + length(x.v) as at, concat(acc.found, array({here})) as found))"
    none = "cast(array() as array<struct<start:int,v:string,before:string>>)"
    holds = f"contains(text, '{NEEDED[kind]}') and text rlike {pattern}" if kind in NEEDED else f"text rlike {pattern}"
    return f"if({holds}, aggregate({parts}, struct(0 as at, {none} as found), (acc, x) -> {step}, acc -> acc.found), {none})"


def _judged(kind: str) -> str:
    """Candidates of a kind with their votes and measures."""
    valid = _valid(kind)
    known = f"if(x.v rlike {_quoted(KNOWN[kind])}, 1, -1)" if kind in KNOWN else "0"
    never = f"if(x.v rlike {_quoted(NEVER[kind])}, -1, 1)" if kind in NEVER else known
    near = f"if(x.before rlike {_quoted(rf'(?<!\w)(?:{CONTEXTS[kind]})(?!\w)')}, 1, 0)"
    against = f"if(x.before rlike {_quoted(rf'(?<!\w)(?:{HARMLESS})(?!\w)')}, -1, 0)"
    size, gaps = "least(length(x.v) div 4, 8)", r"least(length(regexp_replace(x.v, r'\w', '')), 4)"
    fields = f"{KINDS.index(kind)}, x.start, x.start + length(x.v), {valid}, array(if({valid}, 1, -1), {never}, {near}, {against}), {size}, {gaps}"
    return f"transform({kind}, x -> cast(struct({fields}) as {_CANDIDATE}))"


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``found``, an array of all candidates of the row's text."""
    texts = staged(docs.selectExpr(*keep, "coalesce(text, '') as text"), keep, **{kind: _matches(kind) for kind in KINDS})
    return texts.selectExpr(*keep, f"concat({', '.join(_judged(kind) for kind in KINDS)}) as found")


def reliabilities(patterns: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data by kind and votes, from how often each combination occurs (kind, votes and count).

    Every kind has its own share of personal data, every labeler its own chances of each vote. The first guess follows
    the majority.
    """
    truth = {(r.kind, *r.votes): 1 / (1 + math.exp(-1.5 * sum(r.votes))) for r in patterns}
    count = {(r.kind, *r.votes): r["count"] for r in patterns}
    for _ in range(rounds):
        votes, share = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for key, p in truth.items():
            for y, weight in ((1, p * count[key]), (0, (1 - p) * count[key])):
                share[key[0], y] += weight
                for labeler, vote in enumerate(key[1:]):
                    votes[labeler, vote, y] += weight
        total = {(labeler, y): sum(votes[labeler, v, y] for v in (-1, 0, 1)) for labeler in range(VOTES) for y in (0, 1)}
        for key in truth:
            odds = math.log(share[key[0], 1] / share[key[0], 0])
            odds += sum(math.log(votes[n, v, 1] / total[n, 1] * total[n, 0] / votes[n, v, 0]) for n, v in enumerate(key[1:]))
            truth[key] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return truth


def _features(c: str) -> list[str]:
    """Inputs of the classifier: which kind, votes and measures."""
    return [*(f"if({c}.kind = {k}, 1D, 0D)" for k in range(len(KINDS))), *(f"cast({c}.votes[{n}] as double)" for n in range(VOTES)), f"{c}.size / 8D", f"{c}.gaps / 4D"]


def learn(found: DataFrame) -> str:
    """The classifier as an SQL expression for the probability of a candidate ``c``.

    Candidates are counted by kind, votes and measures, so that all of them count, while there are never more than a few
    thousand rows to learn from.
    """
    grouped = found.select(F.explode("found").alias("c")).groupBy("c.kind", "c.votes", "c.size", "c.gaps").count()
    grouped = materialize(grouped, "vote-patterns")
    patterns = grouped.groupBy("kind", "votes").agg(F.sum("count").alias("count")).collect()
    if not patterns:
        return "0D"
    spark = found.sparkSession
    rows = [(k[0], list(k[1:]), p) for k, p in sorted(reliabilities(patterns).items())]
    rows = grouped.join(spark.createDataFrame(rows, "kind int, votes array<int>, p double"), ["kind", "votes"]).withColumn("c", F.struct("kind", "votes", "size", "gaps"))
    names = [f"f{i}" for i in range(len(_features("c")))]
    rows = rows.select("p", "count", *[F.expr(f).alias(n) for f, n in zip(_features("c"), names, strict=True)])
    # Each combination counts as personal data with its probability, and as none with the rest.
    both = rows.withColumn("y", F.explode(F.array(F.lit(1.0), F.lit(0.0)))).withColumn("weight", F.expr("count * if(y = 1, p, 1 - p)"))
    model = LogisticRegression(labelCol="y", weightCol="weight", regParam=0.001).fit(VectorAssembler(inputCols=names, outputCol="features").transform(both))
    terms = " + ".join(f"{float(w)!r}D * {f}" for w, f in zip(model.coefficients.toArray(), _features("c"), strict=True))
    return f"1D / (1D + exp(-({float(model.intercept)!r}D + {terms})))"


def find_personal_data(docs: DataFrame, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and ``spans``, its personal data: start, kind (place in ``KINDS``), end and base.

    Positions are code points, the end exclusive; spans are sorted by start and kind. ``base`` marks e-mail addresses, IP addresses, card
    and phone numbers of valid form; others are there because the classifier gives them ``threshold`` or more. NULL and empty texts have
    no spans; repeated rows stay; an empty table gives an empty result. Other columns are ignored.
    """
    found = materialize(candidates(docs, keep), "personal-candidates")
    base = f"(c.kind < {len(BASE)} and c.valid)"
    chosen = f"filter(found, c -> {base} or {learn(found)} >= {threshold}D)"
    spans = f"sort_array(transform({chosen}, c -> struct(c.start as start, c.kind as kind, c.end as end, {base} as base)))"
    return found.selectExpr(*keep, f"{spans} as spans")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of the spans of valid form, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    names = f"array({', '.join(map(repr, KINDS))})"

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', get({names}, s.kind), s.start, s.end)), ',')"

    counts = [f"cast(size(filter(spans, s -> s.base and s.kind = {k})) as bigint) as n_{kind}" for k, kind in enumerate(BASE)]
    return found.selectExpr("doc_id", *counts, f"sha2({joined('filter(spans, s -> s.base)')}, 256) as base_sha256", f"{joined('spans')} as spans")
