"""Mining hard negatives: vectors of another label that score nearly as high as a positive.

A score is the inner product of two vectors whose components are scaled and rounded down
to integers.  Every vector is cut into segments, and the mean and the deviation of each
segment are stored.  The product of two segments is the product of their means, give or take
that of their deviations, so summaries bound a score from both sides.  Pairs whose
bounds rule them out go; short segments refine the bounds of the rest, and only what is
left is scored exactly.

The vectors are dealt into groups, and the anchors pass every group in blocks.  A task holds one
group and one block at a time, and each group reports the few best rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.scratch import save_and_reload

#: Components per segment, coarse before fine.  Vectors are padded with zeros to whole segments.
SEGMENTS = (8, 2)
#: Vectors that a task holds at once (some 200 MB with 64 components), rows and anchors scored in one go.
GROUP_ROWS, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 100_000, 16_384, 64
#: Scores that a search accepts: the row's score must lie between ``low`` and ``high``.
WINDOWS = "array<struct<id:long,score:long,low:long,high:long>>"
FOUND = "anchor_id long, id long, score long, vec_id long, vec_score long"
_FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "id", "score", "vec_id", "vec_score")])


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows, padded with zeros to whole segments."""
    sizes = vectors.value_lengths().to_numpy()
    width = math.ceil(max(sizes.max(initial=0), 1) / SEGMENTS[0]) * SEGMENTS[0]
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def summaries(matrix: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, scaled so that their products bound inner products."""
    segments = matrix.reshape(len(matrix), matrix.shape[1] // size, size)
    means = segments.mean(2)
    deviations = np.sqrt(np.square(segments - means[..., None]).sum(2))
    return means * math.sqrt(size), deviations


class Group:
    """Vectors of one group with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [summaries(vectors, size) for size in SEGMENTS]

    def best(self, anchors: "Group", windows: list[list[dict]], same_label: bool, k: int) -> list[dict]:
        """Per anchor and window the ``k`` best rows: higher scores first, ties by smaller id."""
        width = max(self.vectors.shape[1], anchors.vectors.shape[1])
        if self.vectors.shape[1] < width:
            self.__init__(self.ids, self.labels, widened(self.vectors, width))
        if anchors.vectors.shape[1] < width:
            anchors = Group(anchors.ids, anchors.labels, widened(anchors.vectors, width))
        lows = [np.array([w["low"] for w in ws]) for ws in windows]
        highs = [np.array([w["high"] for w in ws]) for ws in windows]
        found = [[(np.empty(0, np.int64),) * 2 for _ in ws] for ws in windows]
        for at in range(0, len(self.ids), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            left = (self.labels[rows, None] == anchors.labels) == same_label
            left &= self.ids[rows, None] != anchors.ids
            least = np.array([low.min() for low in lows]) - 0.5  # scores are whole numbers
            most = np.array([high.max() for high in highs]) + 0.5
            rows = np.flatnonzero(left.any(1)) + at
            left = left[rows - at]
            for (means, deviations), (a_means, a_deviations) in zip(self.levels, anchors.levels):
                centre, spread = means[rows] @ a_means.T, deviations[rows] @ a_deviations.T
                left &= (centre + spread >= least) & (centre - spread <= most)
                kept = left.any(1)
                rows, left = rows[kept], left[kept]
            scores = self.vectors[rows] @ anchors.vectors.T
            for j, per_window in enumerate(found):
                mine = np.flatnonzero(left[:, j] & (scores[:, j] >= least[j]))
                ids, own = self.ids[rows[mine]], scores[mine, j].astype(np.int64)
                for i, (old_ids, old_scores) in enumerate(per_window):
                    inside = (own >= lows[j][i]) & (own <= highs[j][i])
                    all_ids, all_scores = np.concatenate([old_ids, ids[inside]]), np.concatenate([old_scores, own[inside]])
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    per_window[i] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        lows[j][i] = all_scores[order[-1]]
        return [{"anchor_id": int(anchor), "id": w["id"], "score": w["score"], "vec_id": int(vec), "vec_score": int(score)}
                for anchor, ws, per_window in zip(anchors.ids, windows, found)
                for w, (ids, scores) in zip(ws, per_window) for vec, score in zip(ids, scores)]


def search(vectors: DataFrame, anchors: DataFrame, groups: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and window, of the anchor's label or of all others.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` also has ``windows``.  Every
    anchor goes to every group, after the group's vectors.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, group = None, [], None
        for batch in batches:
            numbers = batch["group"].to_numpy()
            is_anchor = batch["windows"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(is_anchor.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[start] != number:
                    number, parts, group = numbers[start], [], None
                if not is_anchor[start]:
                    parts.append(batch.slice(start, end - start))
                    continue
                if group is None:
                    group = _group(pa.Table.from_batches(parts, batch.schema))
                    parts = []
                for at in range(start, end, ANCHORS_AT_ONCE):
                    block = batch.slice(at, min(ANCHORS_AT_ONCE, end - at))
                    yield pa.RecordBatch.from_pylist(
                        group.best(_group(pa.Table.from_batches([block])), block["windows"].to_pylist(), same_label, k), _FOUND)

    dealt = vectors.select((F.pmod(F.xxhash64("vec_id"), F.lit(groups))).cast("int").alias("group"), "vec_id", "label", "vector",
                           F.lit(None).cast(WINDOWS).alias("windows"))
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "label", "vector", "windows")
    ordered = dealt.unionAll(passing).repartition(groups, "group").sortWithinPartitions(
        "group", F.col("windows").isNotNull(), "label", "vec_id")
    best = Window.partitionBy("anchor_id", "id").orderBy(F.desc("vec_score"), "vec_id")
    return ordered.mapInArrow(find, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _group(rows: pa.Table) -> Group:
    return Group(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), as_matrix(rows["vector"].combine_chunks()))


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` of whole numbers, without rows that take no part."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, column: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor's best positives.

    ``vectors`` has ``vec_id``, ``label`` and the vectors in ``column``; ``is_anchor`` tells
    which ``vec_id`` are anchors.  An anchor's positives are the ``n_positives`` other rows of its
    label that score highest.  A positive's negatives are the ``n_negatives`` highest rows of other
    labels with at least ``least_percent`` of its score and no more than its score.  Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  Rows take no part if their id, label, vector or a component is null or
    a component is not finite.  A shorter vector counts as padded with zeros.  A positive below zero has
    no negatives.  Scores are exact up to 2**53.  Rows that repeat a ``vec_id`` are not each other's
    partners.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = save_and_reload(whole_vectors(vectors, column, scale))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / GROUP_ROWS))
    anchors = rows.where(is_anchor)
    window = lambda i, score, low, high: F.struct(i.alias("id"), score.alias("score"), low.alias("low"), high.alias("high"))
    none, top = F.lit(None).cast("long"), F.lit(2**53)
    positives = save_and_reload(search(rows, anchors.withColumn("windows", F.array(window(none, none, -top, top))),
                                       groups, True, n_positives))
    # At most n_positives rows per anchor.
    low = F.ceil(F.col("vec_score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = positives.where("vec_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("vec_id"), F.col("vec_score"), low, F.col("vec_score"))).alias("windows"))
    negatives = search(rows, anchors.join(windows, "vec_id"), groups, False, n_negatives)
    return negatives.select("anchor_id", F.col("id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                            F.col("score").alias("positive_score"), F.col("vec_score").alias("negative_score"))
