"""Toxicity scores from weak supervision.

Many weak voters look at a text: groups of abusive words, word stems learned from
labelled documents, and patterns such as abuse aimed at the reader.  A generative label model
estimates from all documents, most of them unlabelled, how accurate and how correlated
the voters are, and gives each outcome of the vote a probability.  A linear classifier over the
single words and patterns is then trained on those probabilities.

The label model is fitted on the numbers of all combinations of votes, so it sees every
document while the driver holds few rows.  The classifier is trained on the most frequent
outcomes, at most ``OUTCOMES`` of them.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table, text_bytes
from starweave.sources.scratch import save_and_reload

#: Abusive words by group; each group is one voter.
LEXICON = {
    "intelligence": "idiot idiots moron morons imbecile imbeciles stupid dumbass retard retarded",
    "contempt": "scum loser losers clown clowns trash garbage vermin",
    "degrading": "pathetic worthless disgusting",
    "obscene": "fuck fucking fucker motherfucker bitch bastard asshole bullshit",
    "german": "vollidiot arschloch dummkopf schwachkopf missgeburt drecksau wichser hurensohn",
    "french": "connard connasse salope enculé crétin abruti imbécile",
    "spanish": "imbécil estúpido estúpida gilipollas cabrón pendejo hijoputa",
}
THREAT = re.compile(r"\b(?:i(?:'ll| will| am going to) (?:kill|hurt) you|kill yourself|(?:i )?hope you die)\b")
ADDRESS = re.compile(r"\b(?:you|you're|du|tu|eres)(?: \w+){0,2} \Z")
PATTERNS = ("several", "repeated", "dense", "shouted", "threat", "aimed")
VOTERS = (*LEXICON, "learned", *PATTERNS)
#: Labelled documents used to learn further abusive stems.
LABELLED_ROWS = 20_000
#: Lengths of the stems.
STEM_LENGTHS = range(3, 13)
#: A threat is aimed at one of these words.
THREATENED = {"you", "yourself"}
#: Distinct outcomes (words and patterns in a text) the classifier is trained on, the most frequent first.
OUTCOMES = 20_000
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems, and weights for each word of the lexicon and stem, each pattern, any of them, and the rest."""

    learned: tuple[str, ...]
    weights: tuple[float, ...]


def tokens_of(text: bytes) -> list[str]:
    """The words of a text (runs of letters) in lower case."""
    return text.translate(FOLD).decode("utf-8", "replace").lower().split()


class Abuse:
    """Looks up abusive words: whole words of the lexicon, and any word with a learned stem."""

    def __init__(self, learned: tuple[str, ...]):
        listed = [(w, voter) for voter, group in enumerate(LEXICON.values()) for w in group.split()]
        self.words = {w: (k, voter) for k, (w, voter) in enumerate(listed)}
        self.stems = {s: (len(listed) + k, len(LEXICON)) for k, s in enumerate(learned)}
        self.lengths = sorted({len(s) for s in learned})
        self.size = len(listed) + len(learned)

    def find(self, tokens: set[str]) -> dict[str, tuple[int, int]]:
        """The abusive words among ``tokens``, with the number and the voter of each."""
        found = {w: self.words[w] for w in self.words.keys() & tokens}
        for n in self.lengths:
            found |= {t: self.stems[t[:n]] for t in tokens if t[:n] in self.stems}
        return found


def outcome(text: bytes, abuse: Abuse) -> tuple[int, list[int]]:
    """The voters that fire, as bits, and the numbers of the abusive words and stems in the text."""
    tokens = tokens_of(text)
    distinct = set(tokens)
    present = abuse.find(distinct)
    votes = {voter for _, voter in present.values()}
    fired = {}
    if present or distinct & THREATENED:
        plain = text.decode("utf-8", "replace")
        fired["threat"] = THREAT.search(plain.lower())
    if present:
        n = sum(map(tokens.count, present))
        at = [m for w in present for m in [re.search(rf"\b{re.escape(w)}\b", plain, re.IGNORECASE)] if m]
        fired |= {"several": len(present) > 1, "repeated": n > len(present), "dense": 50 * n >= len(tokens),
                  "shouted": any(m[0].isupper() for m in at),
                  "aimed": any(ADDRESS.search(plain[max(0, m.start() - 40):m.start()].lower()) for m in at)}
    votes |= {len(LEXICON) + 1 + k for k, p in enumerate(PATTERNS) if fired.get(p)}
    return sum(1 << v for v in votes), sorted({number for number, _ in present.values()})


def outcomes(learned: tuple[str, ...]) -> Column:
    """The outcome of ``text`` as a column with the fields ``votes`` and ``words``."""

    @arrow_udf("struct<votes:int,words:array<int>>")
    def look(texts: pa.Array) -> pa.Array:
        abuse = Abuse(learned)
        votes, found = zip(*(outcome(t.as_py(), abuse) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(votes, pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                          names=["votes", "words"])

    return look.asNondeterministic()(text_bytes())


def learn_stems(documents: DataFrame, labels: DataFrame, least_lift: float = 20.0) -> tuple[str, ...]:
    """Beginnings of words that toxic documents hold and clean ones hardly ever do.

    ``labels`` has ``doc_id`` and ``toxic``; ``LABELLED_ROWS`` of them are used, chosen by
    hash.  Documents whose words have the same eight smallest hashes are copies and count
    once, so a copied text does not lend its rare words weight.  A stem must be too
    one-sided to be chance among all the stems tried.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED_ROWS)

    @arrow_udf("binary")
    def signature(texts: pa.Array) -> pa.Array:
        smallest = (heapq.nsmallest(8, set(map(zlib.crc32, t.as_py().lower().split()))) for t in texts)
        return pa.array([b"".join(h.to_bytes(4) for h in hashes) for hashes in smallest], pa.binary())

    labelled = documents.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = labelled.groupBy(signature("text").alias("_copy"), "toxic").agg(F.min("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = set(tokens_of(text.as_py()))
                counts[toxic != 0].update({"", *(t[:n] for n in STEM_LENGTHS for t in tokens if len(t) >= n)})
            stems = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)],
                names=["stem", "clean", "toxic"])

    counted = texts.select("toxic", "text").mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = save_and_reload(counted.where("toxic > 0"))
    total = counted.where("stem = ''").head()  # the empty stem counts the documents
    if total is None or not total.clean:
        return ()
    tried = counted.count()
    base = total.toxic / (total.toxic + total.clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    lift = F.lit(least_lift) * (F.col("clean") + 0.1) / total.clean <= F.col("toxic") / total.toxic
    # The labelled texts are bounded, and so are the stems in them.
    telling = counted.where((F.col("stem") != "") & lift & (surprise >= math.log(10 * tried))) \
        .orderBy(F.desc(F.round(surprise, 6)), F.desc(F.length("stem")), "stem").collect()
    taken = list(Abuse(()).words)
    whole, beginnings = set(taken), {w[:n] for w in taken for n in range(1, len(w) + 1)}
    for stem in (r.stem for r in telling):  # of stems that extend each other, the most telling and then the longest
        if stem not in beginnings and not any(stem[:n] in whole for n in range(1, len(stem))):
            taken.append(stem)
            whole.add(stem)
            beginnings.update(stem[:n] for n in range(1, len(stem) + 1))
    return tuple(taken[Abuse(()).size:])


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that texts are toxic, for each row of 0/1 ``votes`` seen ``counts`` times.

    ``known`` holds the label of texts that have one, else NaN; labels are trusted at 98 %.

    Expectation-maximisation on a two-class model in which each voter fires at its own
    rate in toxic and in clean texts.  In the result, voters that agree beyond what the
    classes explain share their weight.  The priors keep the classes apart when nothing
    or everything is toxic.
    """
    toxic = np.where(votes.any(axis=1), 0.9, 0.02)
    weight = np.ones(votes.shape[1])
    expected = np.array([[0.05], [1.5]]), np.array([[50.0], [10.0]])  # firings among so many clean and toxic texts
    for last in (*[False] * rounds, True):
        mass = np.stack((counts * (1 - toxic), counts * toxic))
        share = np.clip((mass.sum(axis=1) + [18, 2]) / (counts.sum() + 20), 0.05, 0.95)
        rates = np.clip((mass @ votes + expected[0]) / (mass.sum(axis=1, keepdims=True) + expected[1]), 1e-6, 1 - 1e-6)
        if last:  # what is left of the covariance once the class is known; rare voters prove little
            within = sum((m[:, None] * (votes - r)).T @ (votes - r) for m, r in zip(mass, rates)) / max(counts.sum(), 1)
            scale = np.sqrt(np.diag(within))
            excess = np.clip(within / (np.outer(scale, scale) + 0.01), 0, 1)
            weight = 1 / (1 + excess.sum(axis=1) - np.diag(excess))
        odds = math.log(share[1] / share[0]) + (
            votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))) @ weight
        toxic = np.where(np.isnan(known), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.02 + 0.96 * known)
    return toxic


def train_linear(features: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last feature is the constant."""
    w = np.zeros(features.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (counts * (p - target)) + penalty * w
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, gradient)
        w -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn stems from ``labels``, then fit the label model and the classifier on all ``documents``."""
    learned = learn_stems(documents, labels)
    known = labels.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    seen = save_and_reload(documents.select("doc_id", outcomes(learned).alias("o")).join(known, "doc_id", "left").groupBy(
        "o.votes", "o.words", "toxic").agg(F.count(F.lit(1)).alias("n")))
    # A row per combination of voters and label, however many documents and words there are.
    groups = seen.groupBy("votes", "toxic").agg(F.sum("n").alias("n")).orderBy("votes", "toxic").collect()
    rows = seen.orderBy(F.desc("n"), "votes", "words", "toxic").limit(OUTCOMES).collect()
    # Two made-up outcomes keep the classifier sane on a corpus with no toxic text, or no text at all.
    bits = lambda found: np.array([[r.votes >> v & 1 for v in range(len(VOTERS))] for r in found] or [[0] * len(VOTERS)], float)
    times = lambda found: np.array([r.n for r in found] or [1], float)
    likely = label_model(bits(groups), times(groups), np.array([r.toxic for r in groups] or [None], float))
    chance = {(r.votes, r.toxic): p for r, p in zip(groups, likely)}
    target = np.array([chance[r.votes, r.toxic] for r in rows] or likely[:1])
    n, votes, counts = Abuse(learned).size, bits(rows), times(rows)
    single = np.zeros((len(votes), n))
    for k, r in enumerate(rows):
        single[k, r.words] = 1
    features = np.column_stack((single, votes[:, -len(PATTERNS):], single.any(axis=1), np.ones(len(votes))))
    anchor = np.zeros((2, features.shape[1]))
    anchor[:, -1] = 1
    anchor[1, -2] = 1
    weights = train_linear(np.vstack((features, anchor)), np.append(target, (0.01, 0.95)), np.append(counts, (20, 20)))
    return ToxicityModel(learned, tuple(weights.tolist()))


def toxicity(model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1; null and empty texts are scored like any text without abuse."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        abuse, w, out = Abuse(model.learned), model.weights, []
        for t in texts:
            votes, found = outcome(t.as_py(), abuse)
            odds = w[-1] + w[-2] * bool(found) + sum(w[k] for k in found) + sum(
                w[abuse.size + k] for k in range(len(PATTERNS)) if votes >> (len(LEXICON) + 1 + k) & 1)
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        return pa.array(out, pa.float64())

    return score.asNondeterministic()(text_bytes())


def held_out(remainder: int = 1) -> Column:
    """Documents whose labels are kept for testing: a third, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == remainder, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Only labels of documents that are not held out are learned from.  Repeated rows each
    get a row; a null ``doc_id`` is not held out.  Other columns are not read.
    """
    model = fit(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    model = fit(documents, labels.where(~held_out()))
    return documents.where(toxicity(model) < threshold)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, with a third of the labels held out."""
    return score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
