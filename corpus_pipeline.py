"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``.  Each takes the documents that the stage
before kept and returns those it keeps, with the same columns; the last returns where
each document's tokens lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.llm.decontaminate import without_contaminated
from starweave.llm.packing import pack_all
from starweave.llm.secrets import mask_secrets
from starweave.llm.simhash import first_of_each_group
from starweave.llm.tables import read_table
from starweave.llm.toxicity import without_toxic
from starweave.sources.scratch import save_and_reload


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return without_toxic(docs, read_table(spark, source_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets inside the texts; no document is dropped."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_all(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is written and read back."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, source_dir))
    return docs
