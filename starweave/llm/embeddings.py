"""Near-duplicate embeddings, linked where their cosine reaches a threshold.

Unit vectors are turned by fixed random rotations.  The signs of the turned vector are
its binary code.  The code under the first rotation is stored packed, with its inner product
with the vector as its correction.  The inner product of one vector's code and another vector,
divided by the correction, is an unbiased estimate of the cosine.  Only pairs whose
confidence interval holds the threshold or more are computed exactly, in double precision.

Candidates share a band: 24 successive bits of the codes under several rotations.  With
64 bands, about two in a million pairs at cosine 0.98 share none, and fewer still of
closer ones.  Bands with many vectors are cut into blocks, and each pair of blocks is compared
in a task of its own.  A pair counts only in the first band it shares, so links are
counted without writing out pairs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starweave.llm.tables import read_table
from starweave.operators.graph import connected_components
from starweave.sources.scratch import save_and_reload, splittable

BANDS, BAND_BITS = 64, 24
#: Vectors of one band that are compared in one go.
BLOCK = 1024
#: Rows that a task takes; it holds some 1 kB for each.
ROWS_PER_TASK = 20_000
PAIRS_AT_ONCE = 1 << 16
#: Half the width of the confidence interval in standard deviations; it misses about one pair in a billion.
CONFIDENCE = 6
#: Allowance for rounding of the estimates.
ROUNDING = 1e-5


@lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Random orthogonal matrices, enough for all bands; the same on every machine."""
    random = np.random.default_rng(size)
    number = -(-BANDS * BAND_BITS // size)
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(number)])


def encode(vector: np.ndarray) -> dict | None:
    """Digest, vector, packed code, its correction and band keys; None if the vector can link with nothing."""
    norm = np.linalg.norm(vector) if len(vector) else 0.0
    if not (np.isfinite(norm) and norm > 0):
        return None
    unit = vector / norm
    turned = rotations(len(unit)) @ unit
    correction = min(np.abs(turned[0]).sum() / np.sqrt(len(unit)), 1.0)
    code = np.packbits(np.pad(turned[0] > 0, (0, -len(unit) % 64)))
    bits = (turned > 0).ravel()[:BANDS * BAND_BITS].reshape(BANDS, BAND_BITS)
    keys = bits @ (1 << np.arange(BAND_BITS)) + (np.arange(BANDS) << BAND_BITS)
    return {"digest": hashlib.blake2b(vector.tobytes(), digest_size=16).digest(), "vector": vector.tobytes(),
            "code": code.tobytes(), "correction": float(correction), "keys": keys.tolist()}


def signs(codes: np.ndarray, size: int) -> np.ndarray:
    """Packed codes, one per row, as 1 and -1."""
    return np.unpackbits(codes, axis=1)[:, :size].astype(np.float32) * 2 - 1


def estimates(codes: np.ndarray, corrections: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosines between coded vectors and unit vectors under the first rotation."""
    return np.einsum("ij,ij->i", codes, turned) / (np.sqrt(codes.shape[1]) * corrections)


def may_link(codes: np.ndarray, corrections: np.ndarray, turned: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the confidence interval of a pair's cosine reaches the threshold.

    The error is that of the code times the part of the other vector across the first one, in a random
    direction; that part is at most as long as at the threshold.
    """
    across = np.sqrt(1 - corrections**2) / corrections * np.sqrt(1 - threshold**2)
    deviations = min(CONFIDENCE / np.sqrt(max(codes.shape[1] - 1, 1)), 1.0)  # no part is longer than the whole
    return estimates(codes, corrections, turned) + deviations * across + ROUNDING >= threshold


def link_cells(cells: np.ndarray, blocks: np.ndarray, units: np.ndarray, codes: np.ndarray, corrections: np.ndarray,
               turned: np.ndarray, keys: np.ndarray, bands: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs to link; rows are sorted by cell.

    In a cell of two blocks only pairs across them are compared.
    """
    ends = np.repeat(np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells)),
                     np.diff(np.concatenate(([0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]))))
    partners = ends - np.arange(len(cells)) - 1  # rows of the cell after this one
    mixed = np.maximum.reduceat(blocks, starts := np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))) \
        != np.minimum.reduceat(blocks, starts)
    mixed = np.repeat(mixed, np.diff(np.append(starts, len(cells))))
    found, done, total = [], 0, np.cumsum(partners)
    while done < len(cells):
        until = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        number = partners[done:until]
        a = np.repeat(np.arange(done, until), number)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(number) - number, number)
        done = until
        keep = ~mixed[a] | (blocks[a] != blocks[b])
        a, b = a[keep], b[keep]
        near = may_link(codes[a], corrections[a], turned[b], threshold)
        a, b = a[near], b[near]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
        a, b = a[near], b[near]
        first = ~((keys[a] == keys[b]) & (np.arange(BANDS) < bands[a, None])).any(axis=1)
        found.append(np.stack((a[first], b[first])))
    return tuple(np.concatenate(found, axis=1))


def local_roots(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``nodes`` that each row reaches over the links (a, b)."""
    root = nodes.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            return root


def similar_classes(classes: DataFrame, threshold: float) -> DataFrame:
    """For each linked class partial numbers ``n`` of linked vectors, and a smaller linked class ``root``.

    ``classes`` has ``node``, ``copies``, ``label``, ``vector``, ``code``, ``correction`` and ``keys``.
    """
    banded = classes.select("node", "label", F.octet_length("vector").alias("size"), F.posexplode("keys").alias("band", "key"))
    band = ["label", "size", "key"]
    sizes = banded.groupBy(*band).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK)
    shared = banded.join(splittable(sizes), band).withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    cells = save_and_reload(shared.select("node", "band", "block", other, *band).select(
        "node", "band", "block",
        F.xxhash64(*band, F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    tasks = int(cells.count() // ROWS_PER_TASK) + 1

    def compare(table: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 3
        order = np.lexsort((table["cell"].to_numpy(),))
        columns = {c: table[c].to_numpy()[order] for c in ("node", "copies", "band", "block", "cell", "size", "correction")}
        vectors, codes = (table[c].take(pa.array(order)) for c in ("vector", "code"))
        keys = np.stack(table["keys"].to_numpy()[order])
        parts = []
        for size in np.unique(columns["size"]):  # vectors of one length
            at = np.flatnonzero(columns["size"] == size)
            units = np.stack([np.frombuffer(vectors[int(i)].as_py(), np.float64) for i in at])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            packed = np.stack([np.frombuffer(codes[int(i)].as_py(), np.uint8) for i in at])
            turned = (units @ rotations(units.shape[1])[0].T).astype(np.float32)
            a, b = link_cells(columns["cell"][at], columns["block"][at], units, signs(packed, units.shape[1]),
                              columns["correction"][at], turned, keys[at], columns["band"][at], threshold)
            nodes, copies = columns["node"][at], columns["copies"][at]
            n = np.bincount(a, copies[b], len(at)) + np.bincount(b, copies[a], len(at))
            linked = n > 0
            parts.append((nodes[linked], n[linked].astype(np.int64), local_roots(nodes, a, b)[linked]))
        if parts:
            out = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("node", "n", "root"), out)))

    rows = cells.join(classes.select("node", "copies", "vector", "code", "correction", "keys", F.octet_length("vector").alias("size")), "node")
    return rows.groupBy(F.pmod("cell", F.lit(tasks)).alias("_task")).applyInArrow(compare, "node long, n long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null, they have the same length, and
    their cosine is at least ``threshold``.  Null, empty and zero vectors and those with a
    null or non-finite component link with nothing.  ``n_links`` counts the other vectors
    linked directly.  Equal vectors are compared once.  Rows that repeat a ``vec_id``
    count as separate vectors but share a component; a vector with a null id links with nothing.
    Other columns of the input are not read.
    """

    @arrow_udf("struct<digest:binary,vector:binary,code:binary,correction:double,keys:array<long>>")
    def encoded(column: pa.Array) -> pa.Array:
        kind = pa.struct([("digest", pa.binary()), ("vector", pa.binary()), ("code", pa.binary()), ("correction", pa.float64()),
                          ("keys", pa.list_(pa.int64()))])
        return pa.array([None if v is None or None in v else encode(np.array(v, np.float64)) for v in column.to_pylist()], kind)

    coded = F.when(F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.col("embedding"))
    rows = save_and_reload(vectors.select("vec_id", "label", encoded(coded).alias("e")))
    classes = save_and_reload(rows.where("e is not null").groupBy("label", F.col("e.digest").alias("digest")).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        *(F.first(f"e.{c}").alias(c) for c in ("vector", "code", "correction", "keys"))))
    links = save_and_reload(similar_classes(classes, threshold))
    reached = connected_components(links.select("node", "root"))
    totals = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = classes.select("label", "digest", "node", "copies").join(totals, "node", "left").join(reached, "node", "left")
    found = rows.select("vec_id", "label", F.col("e.digest").alias("digest")).join(splittable(known), ["label", "digest"], "left")
    component = F.coalesce("component", "node", "vec_id")
    return found.select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
