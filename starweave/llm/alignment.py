"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes.  ``pandas.merge_asof``, keyed by
document, finds for the start of every token the other side's token that covers it.  Both
directions together give every pair of overlapping tokens, and bytes where tokens of both
sides end cut the text into groups.

How often two token ids meet is counted over the whole corpus.  Documents lie in chunks
of some megabytes.  Each chunk fetches the counts of the pairs it holds, so no worker
needs the counts of all pairs and no text is read twice.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload

#: Bytes of text aligned in one go, and bytes whose documents share one fetch of counts.
BATCH_BYTES, CHUNK_BYTES = 2 << 20, 16 << 20
#: Words whose tokens a Python worker remembers (some 200 MB).
WORDS_REMEMBERED = 600_000
#: Neither tokenizer has a token that reaches over these places: before a space that follows a word
#: (but for one that ends the text, which sentencepiece takes only together with a word).
WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: How a byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_TOKENS = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "pairs": [], "times": []}
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>, chunk long")
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                      ("times", pa.list_(pa.int32())), ("chunk", pa.int64())])


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes in turn for U+0100 and up."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (A) and a sentencepiece model (B), both applied word by word.

    The tokens of recent words are remembered, one word after another in ``tokens``.
    """

    def __init__(self, definition: bytes, model: bytes):
        letters, bpe = byte_alphabet(), json.loads(definition)["model"]
        entries = {bytes(letters[c] for c in entry): i for entry, i in bpe["vocab"].items() if set(entry) <= letters.keys()}
        special = {t["content"].encode() for t in json.loads(definition).get("added_tokens", [])}
        ranks = {entry: i for entry, i in entries.items() if entry not in special}
        merged = [bpe["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in bpe["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary is not in the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the sentencepiece model has pieces that reach over the start of a word")
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        a_sizes[list(ranks.values())] = [len(entry) for entry in ranks]
        self.sizes = a_sizes, np.array([len(p) for p in self.b_bytes])
        # Ids as text with what may follow them: the next id, the other side or the next group.
        self.labels = [np.array([[f"{i}{mark}" for mark in marks] for i in range(len(sizes))], object)
                       for sizes, marks in zip(self.sizes, (",|", ",;"))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = [np.empty(0, np.int64)] * 2
        self.cuts = [np.zeros(1, np.int64)] * 2

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of new words.  A word that B does not give back becomes -1."""
        found = [self.a.encode_ordinary(w) for w in words], self.b.encode([w[1:] for w in words], num_threads=1)
        at = len(self.cuts[0]) - 1
        for i, (word, b) in enumerate(zip(words, found[1])):
            self.known[word] = at + i if b"".join([self.b_bytes[t] for t in b]) == word.encode() else -1
        for side, tokens in enumerate(found):
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            flat = np.fromiter(itertools.chain.from_iterable(tokens), np.int64, sizes.sum())
            self.tokens[side] = np.concatenate([self.tokens[side], flat])
            self.cuts[side] = np.concatenate([self.cuts[side], self.cuts[side][-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts both sides give back and, for each side, those texts' ids and numbers of tokens."""
        words = [WORD_START.split(t) for t in texts]
        distinct = dict.fromkeys(itertools.chain.from_iterable(words))
        if len(self.known) + len(distinct) > WORDS_REMEMBERED:
            self.forget()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        found = [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) for w in words]
        whole = np.array([w.min() >= 0 for w in found], bool)
        found = [w for w, ok in zip(found, whole) if ok]
        at, sides = np.concatenate([np.empty(0, np.int64), *found]), []
        for tokens, cuts in zip(self.tokens, self.cuts):
            sizes = cuts[at + 1] - cuts[at]
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids = tokens[np.arange(before[-1]) + np.repeat(cuts[at] - before[:-1], sizes)]
            sides.append((ids, np.diff(before[np.cumsum([0, *map(len, found)])])))
        return whole, sides


@lru_cache(maxsize=1)
def _tokenizers(definition: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of every pair of overlapping tokens.

    Both have ``document``, ``start`` (rising over all rows) and ``token`` (the position).
    """
    covering_b = pd.merge_asof(a, b, on="start", by="document", suffixes=("_a", "_b"))
    starts = b[~b["start"].isin(a["start"])]  # the others are found from the other side
    covering_a = pd.merge_asof(starts, a, on="start", by="document", suffixes=("_b", "_a"))
    return tuple(np.concatenate([covering_b[c].to_numpy(), covering_a[c].to_numpy()]) for c in ("token_a", "token_b"))


def align_batch(texts: list[str], tokenizers: TokenizerPair) -> list[dict]:
    """Groups and links of every text.  Both tokenizers get the text as it is."""
    whole, sides = tokenizers.encode(texts)
    n = int(whole.sum())
    (a, a_counts), (b, b_counts) = sides
    (a_ends, b_ends) = (np.cumsum(sizes[ids]) for (ids, _), sizes in zip(sides, tokenizers.sizes))
    a_frame, b_frame = (
        pd.DataFrame({"document": np.repeat(np.arange(n), counts), "start": ends - sizes[ids], "token": np.arange(len(ids))})
        for (ids, counts), ends, sizes in zip(sides, (a_ends, b_ends), tokenizers.sizes))
    a_cuts, b_cuts = (np.concatenate([[0], np.cumsum(counts)]) for counts in (a_counts, b_counts))

    left, right = overlaps(a_frame, b_frame)
    document = a_frame["document"].to_numpy()[left]
    size = math.prod(map(len, tokenizers.sizes))
    pairs, times = np.unique(document * size + a[left] * len(tokenizers.sizes[1]) + b[right], return_counts=True)
    pair_cuts = np.searchsorted(pairs, np.arange(n + 1) * size)
    links = np.bincount(document, minlength=n)

    # The group of a token is the number of groups that end before its own end.
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_closes, b_closes = (np.isin(ends, common, assume_unique=True) for ends in (a_ends, b_ends))
    a_group, b_group = (np.cumsum(closes) - closes for closes in (a_closes, b_closes))
    a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(common)))]) for group in (a_group, b_group))
    # A group is written as its tokens of A, then those of B.
    text = np.empty(len(a) + len(b), object)
    text[np.arange(len(a)) + b_before[a_group]] = tokenizers.labels[0][a, a_closes.astype(int)]
    text[np.arange(len(b)) + a_before[b_group + 1]] = tokenizers.labels[1][b, b_closes.astype(int)]
    groups = np.diff(np.concatenate([[0], np.cumsum(a_closes)])[a_cuts])
    rows = iter([{"n_a": int(a_counts[i]), "n_b": int(b_counts[i]), "n_groups": int(groups[i]), "n_links": int(links[i]),
                  "groups": "".join(text[a_cuts[i] + b_cuts[i]:a_cuts[i + 1] + b_cuts[i + 1]])[:-1],
                  "pairs": pairs[pair_cuts[i]:pair_cuts[i + 1]] % size, "times": times[pair_cuts[i]:pair_cuts[i + 1]]}
                 for i in range(n)])
    return [next(rows) if ok else NO_TOKENS for ok in whole]


def _aligned_rows(batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair, digest: bool) -> Iterator[pa.RecordBatch]:
    """The alignment of every text, some megabytes of text at a time."""
    done = size = 0
    partition = TaskContext.get().partitionId() << 32
    ids, texts = [], []

    def aligned() -> pa.RecordBatch:
        found = iter(align_batch([f" {t}" for t in texts if t], tokenizers))
        rows = [{"doc_id": i, "chunk": partition + done // CHUNK_BYTES} | (next(found) if t else NO_TOKENS)
                for i, t in zip(ids, texts)]
        if digest:
            for row in rows:
                row["groups"] = row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        return pa.RecordBatch.from_pylist(rows, _ALIGNED)

    for batch in batches:
        for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"]):
            raw = raw.as_py()
            try:
                text = raw.decode()
            except UnicodeDecodeError:
                text = ""
            ids.append(doc_id)
            texts.append(text)
            size += len(raw)
            if size >= BATCH_BYTES:
                yield aligned()
                done, size = done + size, 0
                ids.clear()
                texts.clear()
    if ids:
        yield aligned()


def align_tokens(documents: DataFrame, byte_level_file: str, sentencepiece_file: str, digest: bool = False) -> DataFrame:
    """One row per document: how the tokens of two tokenizers overlap in its text.

    A space goes before each text.  ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups``
    the number of groups and ``n_links`` that of overlapping pairs.  ``groups`` lists the ids,
    ``a1,a2|b1;a3|b2,b3``; with ``digest`` it is the SHA-256 of that list, which saves much
    space.  ``count_sum`` adds up, over the links, how many documents have their two ids
    linked.  ``n_best`` is the number of links whose count no other partner of the id of A exceeds.

    A text that is null, empty, not UTF-8 or not given back by both tokenizers (one that holds
    U+2581, for example) has no tokens: its numbers are 0 and its list is empty.  Repeated rows
    each get a row and count each as a document.  A ``doc_id`` may be null.  Other columns are not read.
    """
    spark = documents.sparkSession
    definitions = []
    for path in (byte_level_file, sentencepiece_file):
        with open(path, "rb") as f:
            definitions.append(f.read())
    shared = spark.sparkContext.broadcast(tuple(definitions))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aligned_rows(batches, _tokenizers(*shared.value), digest)

    aligned = save_and_reload(documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
                              .mapInArrow(align, ALIGNED))
    b_size = sentencepiece.SentencePieceProcessor(model_proto=definitions[1]).vocab_size()
    return with_counts(aligned, b_size)


def with_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace each document's pairs by ``n_best`` and ``count_sum``, from counts over all documents."""
    held = save_and_reload(aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair")
                           .agg(F.count(F.lit(1)).alias("documents")))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count"))
    # An id of A has at most as many partners as B has ids.
    partners = Window.partitionBy(F.expr(f"pair div {b_size}"))
    counts = counts.withColumn("is_best", F.col("count") == F.max("count").over(partners))
    fetched = held.select("chunk", "pair").join(counts, "pair")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        known, count, best = (counts[c].to_numpy()[order] for c in ("pair", "count", "is_best"))
        pairs, times = (documents[c].combine_chunks() for c in ("pairs", "times"))
        rows = np.repeat(np.arange(len(documents)), pairs.value_lengths().to_numpy())
        at, times = np.searchsorted(known, pairs.flatten().to_numpy()), times.flatten().to_numpy()
        sums = np.zeros((2, len(documents)), np.int64)
        if len(at):
            np.add.at(sums[0], rows, times * best[at])
            np.add.at(sums[1], rows, times * count[at])
        return documents.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return aligned.groupBy("chunk").cogroup(fetched.groupBy("chunk")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece BPE overlap in all documents.

    ``groups_sha256`` is the digest of the aligned groups, or empty for a text without tokens.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))
