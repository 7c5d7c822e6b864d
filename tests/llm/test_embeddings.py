"""Embedding links compared with all pairs: none is false, and at least nine in ten are found."""

import os

import numpy as np

from starweave.llm import embeddings
from starweave.llm.tables import read_table


def brute(rows):
    """Links per row number, over all pairs of equal labels."""
    links = {i: set() for i in range(len(rows))}
    for label in {r[2] for r in rows if r[2] is not None}:
        at = [i for i, r in enumerate(rows) if r[2] == label and r[1] and None not in r[1] and np.isfinite(n := np.linalg.norm(r[1])) and n]
        v = np.array([rows[i][1] for i in at], float)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        for a, b in np.argwhere(v @ v.T >= 0.98):
            if a != b:
                links[at[a]].add(at[b])
    return links


def test_close_vectors_and_odd_rows(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = []
    for group in range(12):
        centre = random.standard_normal(64)
        for _ in range(group * 3 + 1):
            rows.append([len(rows), (centre + 0.05 * random.standard_normal(64)).tolist(), group % 3])
    rows += [[1000 + i, rows[5][1], rows[5][2]] for i in range(30)]
    for v, label in [(None, 1), ([], 1), ([0.0] * 64, 1), ([None] + [1.0] * 63, 1), ([float("nan")] * 64, 1), ([float("inf")] * 64, 1), (rows[5][1], None)]:
        rows.append([len(rows) + 5000, v, label])
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, copies int")
    links = brute(rows)
    for block in (embeddings.BLOCK, 8):  # whole bands, then bands in blocks
        monkeypatch.setattr(embeddings, "BLOCK", block)
        out = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
        assert len(out) == len(rows)
        for i, r in enumerate(rows):
            got = out[r[0]]
            assert 0.9 * len(links[i]) <= got.n_links <= len(links[i])
            assert got.component_id == min([r[0], *(rows[j][0] for j in links[i])]) and got.kept == (got.component_id == r[0])
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_recall_just_above_the_threshold(spark):
    """Every vector of the table gets a made-up partner at a cosine of about 0.982."""
    df = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "embeddings")
    random, rows = np.random.default_rng(6), []
    for r in df.where("embedding is not null and label is not null").collect():
        v = np.array(r.embedding, float)
        noise = random.standard_normal(len(v))
        near = v / np.linalg.norm(v) + 0.19 * noise / np.linalg.norm(noise)
        rows += [[r.vec_id, v.tolist(), r.label], [r.vec_id + 10**6, near.tolist(), r.label]]
    links = brute(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(df).collect()}
    assert all(out[r[0]] <= len(links[i]) for i, r in enumerate(rows))
    assert sum(out.values()) >= 0.9 * sum(map(len, links.values())) > 500


def test_pairs_at_the_threshold_share_a_band():
    random = np.random.default_rng(8)
    for _ in range(2000):
        a, other = np.linalg.qr(random.standard_normal((64, 2)))[0].T
        b = 0.98 * a + np.sqrt(1 - 0.98**2) * other
        assert set(embeddings.encode(a)["keys"]) & set(embeddings.encode(b)["keys"])


def test_estimates_are_unbiased_and_spare_far_pairs_but_no_link():
    random = np.random.default_rng(9)

    def coded(cosine, size, number=3000):
        """Pairs of unit vectors at a cosine, as the comparison gets them."""
        codes, corrections, turned = [], [], []
        for _ in range(number):
            a, other = np.linalg.qr(random.standard_normal((size, 2)))[0].T
            e = embeddings.encode(a)
            codes.append(np.frombuffer(e["code"], np.uint8))
            corrections.append(e["correction"])
            turned.append(embeddings.rotations(size)[0] @ (cosine * a + np.sqrt(1 - cosine**2) * other))
        return embeddings.signs(np.stack(codes), size), np.array(corrections), np.array(turned, np.float32)

    for size in (3, 64, 100):
        assert embeddings.may_link(*coded(0.98001, size), 0.98).all()
    for cosine in (0.0, 0.5, 0.9):
        assert abs(embeddings.estimates(*coded(cosine, 64)).mean() - cosine) < 0.01
    assert embeddings.may_link(*coded(0.5, 64), 0.98).mean() < 0.01
    assert embeddings.may_link(*coded(0.8, 64), 0.98).mean() < 0.3
