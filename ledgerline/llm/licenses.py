"""Licence notices in texts, by Dice similarity of word bigrams with known notices.

A text's lines are normalised (lower case, numbers alike, no punctuation) and compared with each
template. Two bounds lose nothing and leave little to compare: similarity of at least t allows only
lines of m bigrams with n t / (2 - t) <= m <= n (2 - t) / t for a template of n; and a line that
similar must share one of any n - ceil(n t / (2 - t)) + 1 bigrams, so a text without a word of those is
never cut into lines.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

LEAST_DICE = 0.8

# Common licence notices by SPDX family.
TEMPLATES = {
    "Apache": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY": "Licensed under CC BY 4.0.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0.",
    "CC0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "BSD": "Use of this source code is governed by a BSD-style license.",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Proprietary": "All rights reserved.",
}


def _normal(text: str) -> list[str]:
    return re.sub(r"[^a-z0 ]+", " ", re.sub(r"\d+(?:\.\d+)*", "0", text.lower())).split()


def _telling_words(templates: dict[str, str], least: float) -> list[str]:
    """Words one of which every line similar to a template holds: from each of the bigrams that cannot
    all be missing, the word that fewest templates use."""
    words = {name: _normal(text) for name, text in templates.items()}
    uses = lambda w: (sum(w in own for own in words.values()), -len(w))
    telling = set()
    for own in words.values():
        pairs = sorted({(a, b) for a, b in zip(own, own[1:], strict=False)}, key=lambda p: min(map(uses, p)))
        need = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        telling |= {min((w for w in pair if w != "0"), key=uses) for pair in pairs[: len(pairs) - need + 1]}
    return sorted(telling)


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Notices of at least ``least`` similarity: doc_id, license, dice and line, the best template for
    each distinct line of each document (ties: first name).

    NULL and empty texts hold none, repeated rows are reported once, and other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    low = F.lower("text")
    telling = F.lit(False)
    for word in _telling_words(templates, least):
        telling = telling | F.contains(low, F.lit(word))
    lines = docs.filter(telling).select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    plain = F.regexp_replace(F.regexp_replace(F.lower("line"), r"\d+(?:\.\d+)*", "0"), "[^a-z0 ]+", " ")
    lines = lines.withColumn("w", F.split(F.trim(F.regexp_replace(plain, " +", " ")), " "))
    pairs = "array_distinct(zip_with(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1), (a, b) -> concat(a, ' ', b)))"
    longest = max(len(_normal(t)) for t in templates.values()) * (2 - least) / least
    # Repeats inside a line are counted once, so only its number of distinct bigrams is bounded.
    lines = lines.filter("size(w) >= 2").withColumn("pairs", F.expr(pairs)).filter(F.size("pairs") <= math.ceil(longest)).drop("w")
    known = {name: sorted({f"{a} {b}" for a, b in zip(_normal(t), _normal(t)[1:], strict=False)}) for name, t in templates.items()}
    # The templates are a parameter of a few lines, written into the plan.
    rows = F.array(*(F.struct(F.lit(n).alias("license"), F.array(*map(F.lit, p)).alias("own")) for n, p in sorted(known.items())))
    m, n = F.size("pairs"), F.size("t.own")
    near = lines.withColumn("t", F.explode(rows)).filter((m * (2 - least) >= n * least) & (m * least <= n * (2 - least)))
    dice = 2 * F.size(F.array_intersect("pairs", "t.own")) / (m + n)
    near = near.select("doc_id", "line", F.col("t.license").alias("license"), dice.alias("dice")).filter(F.col("dice") >= least)
    best = near.groupBy("doc_id", "line").agg(F.min(F.struct((-F.col("dice")).alias("d"), "license")).alias("b"))
    return best.select("doc_id", F.col("b.license").alias("license"), (-F.col("b.d")).alias("dice"), "line")


def run_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, root, "documents"))
