"""Dropping lines that many documents repeat, such as menus, footers and disclaimers.

Lines are compared without surrounding white space and letter case, by a 128-bit hash.
For every hash the distinct documents that hold it are counted.  A line over the threshold
stays in the first of its documents only.  The texts themselves are shuffled once, to meet
the hashes that they lose.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload, splittable

BLANKS = b" \t\n\v\f\r"
KEPT = pa.struct([("text", pa.binary()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_hash(line: bytes, min_length: int) -> bytes | None:
    """The hash of a line's normalised form, or None if that has fewer characters than ``min_length``."""
    key = line.strip(BLANKS).lower()  # of bytes, so A-Z only
    if len(key) < min_length or (len(key) < 4 * min_length and sum([b & 0xC0 != 0x80 for b in key]) < min_length):
        return None
    return xxhash.xxh3_128_digest(key)


def repeated_lines(documents: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """For every document that loses lines: ``doc_id`` and ``hashes``, those of the lines it loses."""

    @arrow_udf("array<binary>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([{line_hash(line, min_length) for line in t.as_py().split(b"\n")} - {None} for t in texts],
                        pa.list_(pa.binary()))

    held = save_and_reload(documents.where("doc_id is not null")
                           .select("doc_id", F.explode(hashes(text_bytes())).alias("hash")))
    # A hash of one document alone is never dropped, however many rows that document has.
    repeated = held.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                        F.count(F.lit(1)).alias("documents"))
    repeated = repeated.where((F.col("documents") >= min_documents) & (F.col("first_id") < F.col("last_id")))
    lost = held.join(splittable(repeated.select("hash", "first_id")), "hash").where(F.col("doc_id") != F.col("first_id"))
    return lost.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without the lines it loses, ``n_lines`` and ``n_dropped``.

    A line found in ``min_documents`` documents or more stays only in that with the smallest
    ``doc_id``, at all its places there.  Lines shorter than ``min_length`` characters always
    stay.  The other lines keep their order and their white space.

    A null or empty text is one empty line.  A document that loses all its lines has an empty text.  Rows
    without a ``doc_id`` keep their lines and don't count.  Rows that share a ``doc_id`` lose the same
    lines, and each counts.  Other columns are not read.
    """

    @arrow_udf("struct<text:binary,n_lines:long,n_dropped:long>")
    def without_lost(texts: pa.Array, lost: pa.Array) -> pa.Array:
        rows = []
        for text, hashes in zip(texts, lost.to_pylist()):
            lines = kept = text.as_py().split(b"\n")
            if hashes:
                hashes = set(hashes)
                kept = [line for line in lines if line_hash(line, min_length) not in hashes]
            rows.append({"text": b"\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, KEPT)

    lost = repeated_lines(documents, min_documents, min_length).withColumnRenamed("doc_id", "_lost_id")
    texts = documents.select("doc_id", text_bytes().alias("text"))
    # The lists are hashed, so that the texts are shuffled once and never sorted.
    joined = texts.join(lost.hint("shuffle_hash"), F.col("doc_id") == F.col("_lost_id"), "left")
    kept = joined.select("doc_id", without_lost("text", "hashes").alias("kept"))
    return kept.select("doc_id", F.col("kept.text").cast("string").alias("text"), "kept.n_lines", "kept.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that all documents lose because an earlier document holds them, with a digest of what each keeps."""
    kept = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
