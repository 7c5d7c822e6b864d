"""Packed sequences hold every token once, fit, and cost less than single-length packing."""

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starweave.llm import packing


def check(rows, sizes):
    tokens, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        if r.n_tokens:
            sequences[r.sequence_id].append((r.position, r.position + r.n_tokens, r.sequence_length))
    assert tokens == sizes
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
        assert parts[0][2] == min(x for x in packing.LENGTHS if x >= parts[-1][1])
    return sum(packing.sequence_cost(p[0][2]) for p in sequences.values()), sequences


def test_every_token_is_packed_once(spark, monkeypatch):
    rng = random.Random(1)
    sizes = {i: rng.choice([0, 1, 40, 511, 512, 513, 4096, 4097, 20_000, rng.randrange(1, 3000)]) for i in range(400)}
    docs = spark.createDataFrame([(i, n, "x") for i, n in sizes.items()], "doc_id long, n long, part string")
    cost, _ = check(packing.pack_documents(docs, F.col("n")).collect(), sizes)
    plain = sum(packing.sequence_cost(4096) for _ in range(-(-sum(sizes.values()) // 4096)))
    assert cost < 1.03 * plain  # 4,096-token sequences without any padding, which no packing can reach
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    check(packing.pack_documents(docs, F.col("n")).collect(), sizes)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b"), (2, ""), (3, "x " * 50_000)], "doc_id long, text string")
    rows = packing.pack_all(spark, docs).collect()
    assert [r.sequence_id for r in rows if r.doc_id in (1, 2)] == [None] * 3
    assert sum(r.n_tokens for r in rows if r.doc_id == 3) == 50_002 and os.environ["TOKENIZER_DIR"]
    assert packing.pack_all(spark, docs.limit(0)).count() == 0


def test_no_single_length_is_cheaper():
    rng = random.Random(3)
    cases = [[300] * 1000, [700] * 500, [5] * 3000, [4096] * 9 + [1], [], [rng.randrange(1, 4097) for _ in range(900)],
             [rng.choice([130, 300, 1500]) for _ in range(900)]]
    for sizes in cases:
        where, _, lengths = packing.pack(sizes)
        cost = sum(map(packing.sequence_cost, lengths))
        assert len(where) == len(sizes)
        for single in packing.LENGTHS:
            if max(sizes, default=0) <= single:
                alone = packing.best_fit(sizes, (single,), lambda *_: 0)[2]
                assert cost <= sum(map(packing.sequence_cost, alone))
    assert sum(packing.pack([300] * 1000)[2]) < 1.15 * 300_000
