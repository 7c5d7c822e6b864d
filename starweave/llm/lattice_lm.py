"""Likelihood of texts under a subword unigram model that sums over all segmentations.

The pieces are those of an existing subword vocabulary.  Their probabilities start from
the vocabulary's own scores and are fitted to the training texts by expectation-
maximisation.  A word's probability is the sum over all ways to cut it into pieces,
computed by a forward recursion in log space.  Pieces never cross white space, so a
text's probability is the product over its words and its end.

Each distinct word of the corpus is scored once.  The most frequent words are then sent
to every task, and the others are joined; none of those is frequent enough to
overload one.  A count-based word model with add-one smoothing is scored beside it.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload

START = "▁"  # marks the start of a word in the vocabulary
#: Frequent words sent to every task; some 80 MB in a Python worker.
FREQUENT_WORDS = 250_000
LOG_10 = math.log(10)
#: Letters whose segmentations are held at once; longer words are worked through in parts.
PART = 4096


def vocabulary(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces that can occur in lower-cased words.

    The file's scores order the pieces by merge rank; a piece of rank r gets a
    probability proportional to 1 / (r + 10).  Single bytes (``<0x00>`` to ``<0xFF>``)
    spell characters that no piece holds, so every text has a probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            weights[piece] = 1e-6
        elif not (model.is_control(i) or model.is_unknown(i) or any("A" <= c <= "Z" for c in piece)
                  or START in piece[1:]):
            weights[piece] = 1 / (10 - model.get_score(i))
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


class Lattice:
    """All segmentations of words into pieces.

    What leads to a position depends only on the letters before it.  Successive words
    with a common beginning share that work, so words are best given in sorted order.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        # Every ending of a piece, so that a search goes back no further than pieces do.
        self.known: dict[str, float | None] = {p[n:]: None for p in pieces for n in range(1, len(p))}
        self.known |= {p: s for p, s in pieces.items() if not p.startswith("<0x")}
        self.reach = max(map(len, self.known), default=0)
        self.word = ""
        self.into: list[list[tuple[int, str | tuple, float]]] = [[]]
        self.alpha = [0.0]

    def forward(self, word: str) -> None:
        """Log-probability of reaching each position (``alpha``) and the pieces that end there (``into``)."""
        shared = len(os.path.commonprefix((word, self.word)))
        del self.into[shared + 1:], self.alpha[shared + 1:]
        self.word = word
        self.extend(word, self.into, self.alpha)

    def extend(self, word: str, into: list[list[tuple]], alpha: list[float]) -> None:
        """Add the positions of ``word`` that ``into`` and ``alpha`` do not have yet."""
        known = self.known
        for end in range(len(alpha), len(word) + 1):
            found = []
            if known.get(word[end - 1]) is None:
                spelt = tuple(f"<0x{b:02X}>" for b in word[end - 1].encode("utf-8", "replace"))
                found.append((end - 1, spelt, sum(map(self.pieces.__getitem__, spelt))))
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece not in known:
                    break
                if (score := known[piece]) is not None:
                    found.append((start, piece, score))
            into.append(found)
            alpha.append(_log_sum([alpha[start] + score for start, _, score in found]))

    def part(self, word: str, first: int, before: list[float]) -> tuple[list[list[tuple]], list[float]]:
        """``into`` and ``alpha`` of ``PART`` letters from ``first`` on.

        They begin with ``before``: ``alpha`` up to ``first``, as far back as pieces reach.
        """
        into, alpha = [[] for _ in before], before[:]
        self.extend(word[first - len(before) + 1:first + PART], into, alpha)
        return into, alpha

    def log_probability(self, word: bytes) -> float:
        word = START + word.decode("utf-8", "replace")
        if len(word) <= PART:
            self.forward(word)
            return self.alpha[-1]
        alpha = [0.0]
        for first in range(0, len(word), PART):
            alpha = self.part(word, first, alpha)[1][-self.reach - 1:]
        return alpha[-1]

    def expect(self, word: bytes, times: int, counts: dict[str, float]) -> None:
        """Add the expected uses of every piece in ``times`` occurrences of a word."""
        word = START + word.decode("utf-8", "replace")
        if len(word) <= PART:
            self.forward(word)
            self.share_out(self.into, self.alpha, 0, [float(times)], counts)
            return
        before = [[0.0]]
        for first in range(0, len(word), PART):
            before.append(self.part(word, first, before[-1])[1][-self.reach - 1:])
        passing = [float(times)]
        for k in range(len(before) - 2, -1, -1):
            into, alpha = self.part(word, k * PART, before[k])
            passing = self.share_out(into, alpha, len(before[k]) - 1, passing, counts)

    def share_out(self, into: list[list[tuple]], alpha: list[float], first: int, last: list[float],
                  counts: dict[str, float]) -> list[float]:
        """Add the expected uses of the pieces that end after position ``first``.

        ``last`` has the expected segmentations that cut at each of the last positions, as known from what
        follows them; returned are those of the positions up to ``first``.
        """
        passing = [0.0] * (len(alpha) - len(last)) + last
        for end in range(len(alpha) - 1, first, -1):
            if here := passing[end]:
                for start, piece, score in into[end]:
                    share = here * math.exp(alpha[start] + score - alpha[end])
                    passing[start] += share
                    if piece.__class__ is str:
                        counts[piece] += share
                    else:
                        for p in piece:
                            counts[p] += share
        return passing[:first + 1]


def _log_sum(logs: list[float]) -> float:
    """log of the sum of exp(x)"""
    if len(logs) == 1:
        return logs[0]
    top = max(logs)
    return top + math.log(sum([math.exp(x - top) for x in logs]))


@lru_cache(maxsize=1)
def _lattice(pieces: Broadcast) -> Lattice:
    return Lattice(pieces.value)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """Every distinct ``word`` of ``text`` with its occurrences ``n`` in rows where ``train`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for train, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                counts.update(words if train else dict.fromkeys(words, 0))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])

    return texts.select("train", "text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, pieces: dict[str, float], texts: int, rounds: int = 1) -> tuple[dict[str, float], float]:
    """Piece log-probabilities fitted to all counted words, and the log-probability of a text's end.

    The driver gets one number per piece of the vocabulary.  The start values weigh as
    much as 1,000 pieces, so pieces that never occur keep a small probability.
    """
    context = words.sparkSession.sparkContext
    end = math.log(1 / 1000)
    for _ in range(rounds):
        shared = context.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[str, float] = defaultdict(float)
            for batch in batches:
                for word, n in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                    _lattice(shared).expect(word, n, counts)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.float64())],
                                             names=["piece", "uses"])

        uses = dict(words.where("n > 0").select("word", "n").mapInArrow(expect, "piece string, uses double")
                    .groupBy("piece").agg(F.sum("uses")).collect())
        total = sum(uses.values()) + 1000 + texts + 1
        pieces = {p: math.log((uses.get(p, 0.0) + 1000 * math.exp(s)) / total) for p, s in pieces.items()}
        end = math.log((texts + 1) / total)
    return pieces, end


def _frequent(words: DataFrame, most: int) -> int:
    """The least count that at most ``most`` words reach, from a histogram of rounded counts."""
    steps = words.where("n > 0").groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count(F.lit(1)).alias("words"))
    reached, least = 0, 2**62
    for step, number in steps.orderBy(F.desc("step")).collect():  # at most 8 x 64 rows
        reached += number
        if reached > most:
            break
        least = math.ceil(2 ** (step / 8))
    return least


def score_texts(documents: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, token numbers and two log10 probabilities.

    Tokens are the words of the lower-cased (A-Z) text and one end.  ``base_score`` is
    that of the word counts with add-one smoothing, ``score`` that of the lattice.
    ``n_known`` counts the tokens seen in training, ``train_tokens`` all tokens there.
    Only rows where ``held_out`` is false are learned from.  Null texts count as empty;
    repeated rows each get a row; other columns of the input are not read.
    """
    texts = documents.select("doc_id", (~held_out).alias("train"), text_bytes().alias("text"))
    counted = save_and_reload(count_words(texts))
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).head()
    ends = texts.where("train").count()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    pieces, end = fit_pieces(counted, vocabulary(vocabulary_file), ends)
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    @arrow_udf("double")
    def lattice(words: pa.Array) -> pa.Array:
        score, words = _lattice(shared).log_probability, words.to_pylist()
        scores = {w: score(w) / LOG_10 for w in sorted(words)}
        return pa.array([scores[w] for w in words], pa.float64())

    scored = save_and_reload(counted.select("word", "n", lattice("word").alias("lattice")))
    top = scored.where(F.col("n") >= _frequent(counted, FREQUENT_WORDS)).collect()
    frequent = documents.sparkSession.sparkContext.broadcast(
        {bytes(r.word): (math.log10(r.n + 1), r.lattice) for r in top})
    end_count, end_lattice = math.log10(ends + 1), end / LOG_10

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with the sums over frequent words, and a row for each other word."""
        known = frequent.value
        for batch in batches:
            rare: tuple[list, ...] = ([], [], [])
            heads: list[tuple] = []
            for row, doc_id, train, text in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                base, score, seen, total = end_count, end_lattice, int(ends > 0), 1
                for word, n in Counter(words_of(text.as_py())).items():
                    total += n
                    if logs := known.get(word):
                        base += n * logs[0]
                        score += n * logs[1]
                        seen += n
                    else:
                        rare[0].append(row)
                        rare[1].append(word)
                        rare[2].append(n)
                # No word holds a blank, so this key joins with nothing and is spread evenly.
                heads.append((row, b" %d" % row, None, doc_id, train, total, seen, base, score))
            columns = [pa.array(c, t) for c, t in zip(zip(*heads), types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            for at in range(0, len(rare[0]), 500_000):
                words = [pa.array(c[at:at + 500_000], t) for c, t in zip(rare, types)]
                empty = [pa.nulls(len(words[0]), t) for t in types[3:]]
                yield pa.RecordBatch.from_arrays(words + empty, names=names)

    names = ["row", "word", "times", "doc_id", "train", "total", "seen", "base", "score"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = "row long, word binary, times long, doc_id long, train boolean, total long, seen long, base double, score double"
    parts = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "train", "text") \
        .mapInArrow(look_up, schema)
    joined = parts.join(scored.hint("shuffle_hash"), "word", "left")
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("train").alias("train"), F.sum("total").alias("n_tokens"),
        F.sum(F.coalesce("seen", F.when(F.col("n") > 0, F.col("times")))).alias("n_known"),
        F.sum(F.coalesce("base", F.col("times") * F.log10(F.col("n") + 1))).alias("base"),
        F.sum(F.coalesce("score", F.col("times") * F.col("lattice"))).alias("score"))
    return sums.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", F.coalesce("n_known", F.lit(0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihoods of all documents, learned from six sevenths of them (by the CRC-32 of the id)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, source_dir, "documents"), held_out,
                       os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
