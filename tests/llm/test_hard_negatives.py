"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import hard_negatives
from starweave.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, every):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, a, label in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in whole if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)}
    return out


def as_set(found):
    return {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}


@pytest.mark.parametrize("group_rows,at_once", [(100_000, 16_384), (50, 16)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, group_rows, at_once):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", at_once)
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 20))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + 0.7 * random.standard_normal(20)], int(random.integers(4)))
            for i in range(600)]
    rows += [(600 + i, rows[10][1], i % 4) for i in range(60)]  # many ties
    rows += [(700, None, 1), (710, [1.0, None], 1), (720, [float("nan")] * 20, 1), (730, [float("inf")] * 20, 1), (740, rows[0][1], None),
             (750, [], 1), (760, rows[0][1][:7], 1), (770, [0.0] * 20, 2), (780, rows[1][1] + [0.5, 0.25], 3)]
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows],
                                  "vec_id long, embedding array<double>, label int, rank string")
    assert as_set(mine_hard_negatives(table, F.col("vec_id") % 10 == 0)) == brute_force(rows, 10)


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert as_set(mine_hard_negatives(table, F.col("vec_id") == 5)) == set()
    assert as_set(mine_hard_negatives(table, F.col("vec_id") == 1)) == set()
    assert as_set(mine_hard_negatives(table.limit(0), F.col("vec_id") == 1)) == set()
