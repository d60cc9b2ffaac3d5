"""The corpus preparation pipeline: from raw documents to a mix ready for training.

Each stage takes the documents its predecessor kept. They are written as Parquet between stages, to
the shared folder that ``spark.checkpoint.dir`` names, so that a stage can be retried on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.blocks import materialize
from ledgerline.llm.decontamination import drop_leaks
from ledgerline.llm.jaccard import keep_one_of_each
from ledgerline.llm.mixing import mix_corpus
from ledgerline.llm.secrets import redact_secrets
from ledgerline.llm.toxicity import drop_toxic
from ledgerline.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret redaction", redact_secrets),
    ("source mix", mix_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; other tables are read from the same folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
