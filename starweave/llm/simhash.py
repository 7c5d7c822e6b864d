"""Near-duplicate documents by SimHash.

A document's fingerprint holds, for each of 64 bits, whether more than half of its
word shingles' hashes have that bit set.  Documents are linked when their
fingerprints differ in few bits, and linked documents form groups.

Links are found by meeting in the middle.  If two fingerprints differ in at most
2h bits, some value lies within h bits of both.  So each fingerprint is written out
as all values within h bits of it, and fingerprints that share a value are linked.
An odd limit of 2h + 1 bits needs one side to go a bit further.  Such a pair has one
fingerprint with an odd number of set bits, and that one also emits values h + 1
bits away.  Of the 2h + 1 differing bits h + 1 lie in the same half of the word, so
flips within one half are enough.

A value within h bits of one fingerprint and h + 1 of another proves the link, so
all fingerprints that meet at a value are linked to one of them (the centre).  The
work grows with the number of distinct fingerprints, not with the pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes
from starweave.operators.graph import connected_components
from starweave.sources.scratch import save_and_reload, splittable

SEED = 42
#: Values that one task gathers; about 100 MB with the working copies.
VALUES_PER_TASK = 2_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles (fewer words: one shingle; none: 0)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - n + 1].tolist()
    ends = ends[n - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])],
                          np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return documents.select("doc_id", simhash(text_bytes()).alias("fingerprint"))


def ball_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The flips every fingerprint emits, and those that odd ones emit besides."""
    half = max_distance // 2
    pick = lambda bits, k: [sum(1 << b for b in c) for c in combinations(bits, k)]
    near = [m for k in range(half + 1) for m in pick(range(64), k)]
    far = pick(range(32), half + 1) + pick(range(32, 64), half + 1) if max_distance % 2 else []
    return np.array(near, np.uint64), np.array(far, np.uint64)


def similar_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most ``max_distance`` bits apart.

    Every link returned is such a pair, and every such pair is connected by links.
    """
    near, far = ball_masks(max_distance)
    half = max_distance // 2
    rows = distinct.count() * (len(near) + len(far) / 2)
    tasks = max(int(rows // VALUES_PER_TASK) + 1, distinct.sparkSession.sparkContext.defaultParallelism)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(prints), 256):
                part = prints[at:at + 256]
                odd = part[np.bitwise_count(part) % 2 == 1]
                flips = np.concatenate((np.tile(near, len(part)), np.tile(far, len(odd))))
                values = np.concatenate((np.repeat(part, len(near)), np.repeat(odd, len(far)))) ^ flips
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(flips.view(np.int64))], names=["value", "flips"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if not columns:
            return
        values, flips = (np.concatenate(c).view(np.uint64) for c in zip(*columns))
        order = np.argsort(values)
        values, flips = values[order], flips[order]
        prints = values ^ flips
        starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        # A centre must be near its value; the others may be a bit further away.
        top = np.uint64(2**64 - 1)
        centres = np.minimum.reduceat(np.where(np.bitwise_count(flips) <= half, prints, top), starts)
        near_any = np.logical_or.reduceat(np.bitwise_count(flips) <= half, starts)
        sizes = np.diff(np.append(starts, len(values)))
        centre, linked = np.repeat(centres, sizes), np.repeat(near_any, sizes)
        keep = linked & (prints != centre) & (np.bitwise_count(prints ^ centre) <= max_distance)
        pairs = np.unique(np.stack((prints[keep], centre[keep]), axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    spread = distinct.select("fingerprint").repartition(tasks)  # a small table of few files becomes many rows
    values = spread.mapInArrow(emit, "value long, flips long")
    return values.repartition(tasks, "value").mapInArrow(meet, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included.  Null and blank texts have fingerprint zero and are
    linked like any other.  Repeated rows each get a row.  A null ``doc_id`` takes part
    but never names a group; a group of nulls alone has a null ``component_id``.
    Other columns of the input are not read.
    """
    prints = save_and_reload(fingerprints(documents, shingle_words))
    distinct = save_and_reload(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(similar_fingerprints(distinct, max_distance))
    root = distinct.join(reached, distinct.fingerprint == reached.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = splittable(root.join(splittable(smallest), "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents that remain when each group keeps only one, with their own columns.

    The smallest ``doc_id`` of a group stays; of repeated rows with that id one stays.
    Rows with a null ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(documents.where("doc_id is not null"), shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
