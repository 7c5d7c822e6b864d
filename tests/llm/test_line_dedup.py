"""Repeated lines against a plain count over small documents."""

import random
from collections import defaultdict

import pytest

from starweave.llm.line_dedup import drop_repeated_lines

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def brute_force(rows, min_documents):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_documents or min(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("min_documents", [2, 3])
def test_lines_equal_a_plain_count(spark, min_documents):
    random.seed(4)
    # Made up for the test.
    lines = ["All rights reserved, " + str(i) for i in range(12)] + [
        "  ALL RIGHTS RESERVED, 1\t", "", "short", "ünïcödé ä", "ünïcödé äö", "ÜNÏCÖDÉ ÄÖ", " 　 ideographic space", "home | about\r"]
    rows = [(i, "\n".join(random.choices(lines, k=random.randint(1, 6)))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, "Only here, twice\nOnly here, twice"), (44, "x" * 200_000 + "\nall rights reserved, 3")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hash string, n_lines int")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, min_documents).collect()}
    assert found == brute_force(rows, min_documents)


def test_rows_without_or_with_repeated_ids_and_an_empty_table(spark):
    footer = "contact us at the office"
    docs = spark.createDataFrame([(None, footer), (None, footer), (7, footer), (7, footer), (9, f"own line of nine\n{footer}")],
                                 "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()))
    assert rows == [(0, footer), (0, footer), (7, footer), (7, footer), (9, "own line of nine")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
