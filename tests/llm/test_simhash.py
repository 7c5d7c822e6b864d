"""SimHash groups compared with all pairs, on random fingerprints and made-up texts."""

import random

import xxhash

from starweave.llm.simhash import fingerprint, first_of_each_group, near_duplicate_groups, similar_fingerprints
from starweave.operators.graph import connected_components


def reference_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {frozenset(p for p in prints if group[p] == g) for g in set(group.values())}


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(3)
    for distance in (2, 3):
        prints = {0, 2**64 - 1}
        for _ in range(25):
            base = rng.getrandbits(64)
            prints.add(base)
            for flips in (1, 2, 3, 4, 5):
                prints.add(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
        signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
        df = spark.createDataFrame(signed, "fingerprint long")
        links = similar_fingerprints(df, distance)
        assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= distance for r in links.collect())
        root = {r.node: r.component for r in connected_components(links).collect()}
        groups = {}
        for (p,) in signed:
            groups.setdefault(root.get(p, p), set()).add(p % 2**64)
        assert {frozenset(g) for g in groups.values()} == brute_components(sorted(prints), distance)


def test_fingerprint_of_odd_texts():
    long_text = " ".join(f"w{i % 977}" for i in range(70_000))
    for text in (None, "", " \t\n", "One", "one TWO", "a b c d", "Ünï\x1ccode ÄB c", long_text):
        assert fingerprint((text or "").encode()) == reference_fingerprint(text)


def test_groups_and_survivors(spark):
    body = " ".join(f"word{i} and" for i in range(200))
    rows = [(5, body), (3, body.upper()), (9, body + " tail"), (4, None), (2, "  "), (8, "quite another text here"),
            (8, "quite another text here"), (None, "no id at all"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    out = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert {(5, 3), (3, 3), (4, 2), (2, 2), (8, 8), (None, 2)} <= out
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {3, 2, 8} <= set(ids) and not {5, 4} & set(ids) and ids.count(8) == 1 and ids.count(None) == 2
    assert near_duplicate_groups(docs.limit(0)).count() == 0
