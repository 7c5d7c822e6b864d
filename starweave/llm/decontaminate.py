"""Finding benchmark questions and answers inside training documents.

Texts are compared as words: runs of digits, lower-cased letters and non-ASCII
characters.  A document is hit where it holds a window, 13 consecutive words of a benchmark item
(or all words of a shorter one).  One Aho-Corasick automaton finds candidates in a single pass
over a document's words.  Its patterns are the successive blocks of 7 words of every item: each window
holds a whole block, and up to 6 words on either side of a block tell which windows are there.  So
the automaton grows with the benchmark's length only, to some 35 times its size.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes

RESULT = "struct<n_words:long,n_hit:long,items:array<long>,spans:array<struct<start:long,end:long>>>"
_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

#: Word bytes in lower case; every other byte becomes a blank, so offsets stay.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


class Benchmark:
    """The words of all items, and the automaton over their blocks."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        self.window, self.block = window, (window + 1) // 2
        shared: dict[bytes, bytes] = {}  # one copy of every distinct word
        self.items = [(item_id, [shared.setdefault(w, w) for w in text.translate(FOLD).split()]) for item_id, text in items]
        patterns: dict[bytes, tuple[int, list, set]] = {}
        for k, (item_id, words) in enumerate(self.items):
            if 0 < len(words) < window:
                patterns.setdefault(b" ".join(words), (len(words), [], set()))[2].add(item_id)
            elif words:
                for at in range(0, len(words) - self.block + 1, self.block):
                    patterns.setdefault(b" ".join(words[at:at + self.block]), (self.block, [], set()))[1].append((k, at))
        self.automaton = ahocorasick.Automaton()
        for words, value in patterns.items():
            self.automaton.add_word(f" {words.decode('latin-1')} ", value)
        if patterns:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, int | None]]:
        """First word, end and item of every stretch of ``words`` that windows of an item cover."""
        if not len(self.automaton):
            return []
        found, ends = set(), None
        for end, (n, blocks, short) in self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "):
            if ends is None:
                ends = np.cumsum([len(w) + 1 for w in words])  # where the blank after each word is
            stop = int(np.searchsorted(ends, end)) + 1
            found.update((stop - n, stop, item_id) for item_id in short)
            for k, at in blocks:
                item_id, own = self.items[k]
                before = after = 0
                most = min(self.window - n, at, stop - n)
                while before < most and own[at - before - 1] == words[stop - n - before - 1]:
                    before += 1
                most = min(self.window - n, len(own) - at - n, len(words) - stop)
                while after < most and own[at + n + after] == words[stop + after]:
                    after += 1
                if before + n + after >= self.window:
                    found.add((stop - n - before, stop + after, item_id))
        return list(found)


@lru_cache(maxsize=1)
def _benchmark(items: Broadcast, window: int) -> Benchmark:
    return Benchmark(items.value, window)


def summarise(text: bytes, words: list[bytes], found: list[tuple[int, int, int | None]]) -> dict:
    """What the covered stretches of words hit in the original text."""
    if not found:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    edges, items = np.zeros(len(words) + 1, np.int64), set()
    for first, end, item_id in found:
        edges[first] += 1
        edges[end] -= 1
        items.add(item_id)
    hit = np.cumsum(edges[:-1]) > 0
    # Runs of hit words, then where those words start and end in the original text.
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    is_word = np.frombuffer(text.translate(FOLD), np.uint8) != 32
    turns = np.flatnonzero(np.diff(np.concatenate(([False], is_word, [False]))))
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    spans = [{"start": int(characters[turns[2 * a]]), "end": int(characters[turns[2 * b - 1]])}
             for a, b in zip(runs[::2], runs[1::2])]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(i for i in items if i is not None),
            "spans": spans}


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> Column:
    """A column for ``documents``: what the benchmark's windows hit in the ``text``.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted ids of the items found) and ``spans`` (the hit stretches of the
    original text in code points, end exclusive).  Null and wordless texts have no hits.
    An item without words matches nothing; one without an id marks words but is not
    listed.  Rows that repeat an ``item_id`` add their windows to it.  Every worker holds the whole
    benchmark, which may have some tens of megabytes.
    """
    items = [(item_id, bytes(text)) for item_id, text in benchmark.select("item_id", text_bytes()).toLocalIterator()]
    shared = documents.sparkSession.sparkContext.broadcast(items)

    @arrow_udf(RESULT)
    def hits(texts: pa.Array) -> pa.Array:
        searched = _benchmark(shared, window)
        texts = texts.to_pylist()
        words = [t.translate(FOLD).split() for t in texts]
        return pa.array(map(summarise, texts, words, map(searched.find, words)), _RESULT)

    # Not to be evaluated again in every filter on its fields.
    return hits.asNondeterministic()(text_bytes())


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``, ``spans``.

    ``contaminated`` is true when at least one word in ``share`` was hit.  ``items_sha256``
    is the digest of the item ids, sorted as text and joined with commas.
    """
    hits = documents.select("doc_id", benchmark_hits(documents, benchmark, window).alias("hits"))
    ids = F.array_join(F.array_sort(F.col("hits.items").cast("array<string>")), ",")
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), is_contaminated("hits", share).alias("contaminated"),
        "hits.spans")


def is_contaminated(hits: str, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark window."""
    return (F.col(f"{hits}.n_hit") > 0) & (share * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    scanned = documents.withColumn("_benchmark_hits", benchmark_hits(documents, benchmark, window))
    return scanned.where(~is_contaminated("_benchmark_hits", share)).drop("_benchmark_hits")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in all documents: 13-word windows, contaminated from a twentieth of the words on."""
    return contamination_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
