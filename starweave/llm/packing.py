"""Packing documents into training sequences of several permitted lengths.

Pieces are packed longest first.  Each goes to the fullest open sequence that still
has room (best fit).  If none has, a new sequence is opened with the permitted length
that costs least.  In the end every sequence shrinks to the smallest permitted length that
holds its contents.

Which length costs least depends on how full it gets, and so on all pieces together.  So the
pieces are packed under several estimates, and the cheapest packing is kept.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload

#: Permitted sequence lengths in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together; more would hardly fill sequences better.
PIECES_PER_GROUP = 20_000
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = "doc_id long, part long, first_token long, n_tokens long, sequence_id long, sequence_length long, position long"


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: linear layers plus attention."""
    return length * (1 + length / 24_576)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """For each size its sequence and its position there; then the length of every sequence.

    One estimate takes new sequences to be filled up, one to be filled with pieces of the same size.
    The others open no sequence below one of the permitted lengths, so the result never costs
    more than best-fit packing into a single length.
    """
    estimates = [lambda length, size, left: sequence_cost(length) / min(length, left),
                 lambda length, size, left: sequence_cost(length) / (length // size * size)]
    estimates += [lambda length, size, left, least=least: (length < least, length) for least in lengths]
    packings = (best_fit(sizes, lengths, estimate) for estimate in estimates)
    return min(packings, key=lambda packing: sum(map(sequence_cost, packing[2])))


def best_fit(sizes: list[int], lengths: tuple[int, ...], estimate) -> tuple[list[int], list[int], list[int]]:
    """One packing.  ``estimate`` ranks the lengths for a piece that opens a sequence while ``left`` tokens are unpacked."""
    lengths = sorted(lengths)
    left = sum(sizes)
    room: dict[int, list[int]] = {}  # sequences by free room
    free: list[int] = []  # the free rooms there are, ascending
    used: list[int] = []
    size_of: list[int] = []
    where, position = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        at = bisect_left(free, size)
        if at < len(free):
            gap = free[at]
            sequence = room[gap].pop()
            if not room[gap]:
                del room[gap], free[at]
        else:
            length = min((x for x in lengths if x >= size), key=lambda x: (estimate(x, size, left), x))
            sequence, gap = len(used), length
            used.append(0)
            size_of.append(length)
        where[i], position[i] = sequence, used[sequence]
        used[sequence] += size
        left -= size
        if gap := gap - size:
            if gap not in room:
                room[gap] = []
                insort(free, gap)
            room[gap].append(sequence)
    return where, position, [lengths[bisect_left(lengths, u)] for u in used]


def pack_documents(documents: DataFrame, n_tokens: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where every document's tokens go: one row per piece.

    ``n_tokens`` gives a document's tokens.  Longer documents than the longest sequence
    are cut into full sequences and a rest.  A document without tokens (or a null
    number) gets one row with ``n_tokens`` 0 and no sequence.  Repeated rows are packed
    each; a ``doc_id`` may be null; other columns of the input are not read.

    Pieces are dealt out evenly to groups that are packed independently, so no key and
    no group grows with the data.
    """
    longest = max(lengths)
    sized = save_and_reload(documents.select("doc_id", F.coalesce(n_tokens, F.lit(0)).cast("long").alias("total")))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0))))
    pieces = sized.select("doc_id", "total", part.alias("part")).select(
        "doc_id", "part", (F.col("part") * longest).alias("first_token"),
        F.least(F.lit(longest), F.col("total") - F.col("part") * longest).cast("long").alias("n_tokens"))
    groups = int(pieces.count() // PIECES_PER_GROUP) + 1

    def fill(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sizes = table.column("n_tokens").to_pylist()
        where, position, length = pack(sizes, lengths)
        where = np.array(where, np.int64)
        return table.select(["doc_id", "part", "first_token", "n_tokens"]).append_column(
            "sequence_id", pa.array(where + (key[0].as_py() << 32))).append_column(
            "sequence_length", pa.array(np.array(length, np.int64)[where])).append_column(
            "position", pa.array(position, pa.int64()))

    dealt = pieces.where("n_tokens > 0").withColumn("_group", F.monotonically_increasing_id() % groups)
    packed = dealt.groupBy("_group").applyInArrow(fill, PACKED)
    none = F.lit(None).cast("long")
    return packed.unionByName(pieces.where("n_tokens = 0").select(
        "*", none.alias("sequence_id"), none.alias("sequence_length"), none.alias("position")))


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def byte_bpe_length(spark: SparkSession, ranks_file: str, separators: int = 1) -> Column:
    """Tokens of ``text`` under a byte-level BPE, plus the separator that follows a document.

    Null and empty texts have no tokens and get no separator.
    """
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @arrow_udf("long")
    def length(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks.value).encode_ordinary
        return pa.array([len(encode(t.as_py().decode("utf-8", "replace"))) + separators if len(t.as_py()) else 0
                         for t in texts], pa.int64())

    return length(text_bytes())


def pack_all(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Pack documents by their byte-level BPE lengths into sequences of 512 to 4,096 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents, byte_bpe_length(spark, ranks))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_all(spark, read_table(spark, source_dir, "documents"))
