"""Benchmark windows compared with a brute-force search."""

import hashlib
import re
from random import Random

from starweave.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def brute(text, items):
    words, hit, ids = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit |= set(range(j, j + n))
                    ids.add(item_id)
    ids = sorted(str(i) for i in ids if i is not None)
    return (len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < len(hit) and 20 * len(hit) >= len(words))


def test_hits_equal_brute_force(spark):
    passage = " ".join(f"Größe{i % 6} w{i}" for i in range(15))
    items = [(1, passage), (10, "short ITEM, two"), (2, None), (3, "!?"), (10, "same id again"), (None, "no id here"),
             (4, "go go go"), (5, " ".join(f"w{i}" for i in range(12)))]
    texts = [None, "", "...", passage, f"x {passage.replace(' ', ' -- ')} y", passage[8:-9], "a short item two b", "shorts item two",
             "go go go go go", "SAME id\nagain no ID here", passage + " filler" * 700, f"filler {passage} " * 3,
             " ".join(f"w{i}" for i in range(20)), "é" * 5000 + " go go go"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination_report(docs, bench).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: brute(t, items) for i, t in enumerate(texts)}
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert spans[6] == ["short item two"] and spans[13] == ["go go go"] and spans[3] == [passage]
    assert not any(r.n_hit for r in decontaminate.contamination_report(docs, bench.limit(0)).collect())
    assert decontaminate.contamination_report(docs.limit(0), bench).count() == 0


def test_stretches_equal_all_windows():
    """Random words from a small vocabulary, so that blocks and windows meet in many ways."""
    random = Random(5)
    some = lambda n: " ".join(random.choices("abc", weights=[8, 1, 1], k=n))
    for _ in range(300):
        items = [(i, some(random.randrange(1, 40))) for i in range(4)]
        text = " ".join([some(random.randrange(30)), items[0][1], some(5), items[1][1][4:40], some(9)])
        searched = decontaminate.Benchmark([(i, t.encode()) for i, t in items], 13)
        words = text.encode().split()
        found = decontaminate.summarise(text.encode(), words, searched.find(words))
        expected = brute(text, items)
        assert (found["n_words"], found["n_hit"], len(found["items"])) == expected[:3]


def test_a_large_benchmark_makes_one_automaton():
    random = Random(6)
    words = [str(random.randrange(10**6)) for _ in range(300_000)]
    items = [(i, " ".join(words[i:i + 60]).encode()) for i in range(0, len(words), 60)]  # some 2 MB
    searched = decontaminate.Benchmark(items, 13)
    assert searched.find([w.encode() for w in words[60_015:60_030]]) == [(0, 15, 60_000)]
    assert searched.find([w.encode() for w in words[60_050:60_070]]) == []
