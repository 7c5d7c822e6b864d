"""Lattice probabilities compared with an enumeration of segmentations, and base scores with a plain count."""

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starweave.llm import lattice_lm
from starweave.llm.lattice_lm import Lattice, score_texts, vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_over_all_segmentations():
    pieces = vocabulary(FILE)
    assert abs(sum(map(math.exp, pieces.values())) - 1) < 1e-9
    lattice = Lattice(pieces)

    def total(word):
        if not word:
            return 1.0
        return sum(math.exp(pieces[word[:n]]) * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in pieces)

    for word in ("thing", "nationality", "über"):
        assert math.isclose(math.exp(lattice.log_probability(word.encode())), total("▁" + word), rel_tol=1e-9)
    assert math.isfinite(lattice.log_probability("\U0001fabf\x00▁".encode())) and math.isfinite(lattice.log_probability(b"a" * 20_000))


def test_scores_of_odd_and_plain_texts(spark, monkeypatch):
    texts = ["the cat the DOG", "the cat", None, "", "the zebra\x1cx \xa0", "cat " * 5000, "the cat"]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(None, "the", 0.0), (1, "the cat", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    train = Counter(w for i, t, _ in rows if i not in (4, 6) for w in tokens(t))
    n, v = sum(train.values()), len(train)
    expected = sorted((str(i), i in (4, 6), len(tokens(t)), sum(train[w] > 0 for w in tokens(t)), n,
                       round(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in tokens(t)), 5)) for i, t, _ in rows)
    held_out = F.coalesce(F.col("doc_id").isin(4, 6), F.lit(False))
    for frequent in (100_000, 1):  # all words sent to the tasks, then nearly all joined
        monkeypatch.setattr("starweave.llm.lattice_lm.FREQUENT_WORDS", frequent)
        out = score_texts(docs, held_out, FILE).collect()
        assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in out) == expected
        assert all(r.score < 0 for r in out)
    assert score_texts(docs.limit(0), held_out, FILE).count() == 0


def test_long_words_are_scored_in_parts(monkeypatch):
    """Random words (made up for the test) get the same figures in parts of a few letters as in one go."""
    pieces = {p: math.log(0.01 * (k + 1)) for k, p in enumerate(["a", "b", "ab", "aba", "bbaab", "\u2581", "\u2581ab"])}
    pieces |= {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}
    draw = random.Random(5)
    words = ["".join(draw.choice("aabb\u00e9") for _ in range(n)).encode() for n in (1, 7, 8, 9, 40, 301)]

    def figures():
        lattice, counts = lattice_lm.Lattice(pieces), defaultdict(float)
        scores = [lattice.log_probability(w) for w in words]
        for w in words:
            lattice.expect(w, 3, counts)
        return scores + [counts[p] for p in sorted(pieces)]

    whole = figures()
    monkeypatch.setattr(lattice_lm, "PART", 8)
    assert figures() == pytest.approx(whole)


def test_memory_does_not_grow_with_long_words():
    lattice = lattice_lm.Lattice({"a": -1.0, "aa": -2.0, "aaa": -3.0, "\u2581": -4.0})
    tracemalloc.start()
    try:
        lattice.log_probability(b"a" * 200_000)
        lattice.expect(b"a" * 200_000, 1, defaultdict(float))
        assert tracemalloc.get_traced_memory()[1] < 8_000_000
    finally:
        tracemalloc.stop()
