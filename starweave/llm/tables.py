"""Reading the corpus tables, and small column helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes (null: empty), the form in which it goes to Python.

    Bytes need no decoding on the way, so malformed text cannot fail a task.
    """
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, whatever the language."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())
