"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products, which a row's length alone can make large, so near neighbours by
angle don't do. Rows are dealt into shards of bounded size and anchors into blocks; every
block meets every shard in a task of its own. There, rows stand in buckets of similar length,
longest first. A bucket whose longest row can't reach the score still wanted ends the search.
In the others, that score bounds the angle between anchor and row, and so the values that a
row may have in each coordinate. The ranges of the anchor's largest coordinates are looked up
in sorted lists and intersected; only rows inside all of them are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.llm.rows import stored

#: Components are counted in steps of 1/256, so that scores are whole numbers and ties are exact.
STEPS = 256
#: Largest steps of a component; larger ones are held there, so that scores fit into 64 bits.
LARGEST = 2 ** 27
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least this share of the positive's score, in percent, and at most that.
LEAST_SHARE, LARGEST_SHARE = 50, 95
SHARD_ROWS, BLOCK_ANCHORS, BUCKET_ROWS = 16_384, 16_384, 2_048
FOCUS = 4
_SLACK = 1e-9


@dataclass
class Best:
    """The best rows seen so far: highest scores first, ties by smaller id."""

    size: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self, otherwise: float) -> float:
        """The score that a further row must reach to matter."""
        return self.scores[-1] if len(self.scores) == self.size else otherwise

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            if len(scores) > self.size:
                worth = scores >= np.partition(scores, -self.size)[-self.size]
                ids, scores = ids[worth], scores[worth]
            order = np.lexsort((ids, -scores))[:self.size]
            self.ids, self.scores = ids[order], scores[order]


class Bucket:
    """Rows of similar length with their directions, sorted in every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        self.directions = np.ascontiguousarray((vectors / np.maximum(lengths, 1)[:, None]).T)
        self.order = np.argsort(self.directions, axis=1)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def feasible(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may lie within the angle of ``cosine``; None if the lists rule out too few."""
        own, angle = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(cosine, 1.0))
        low = np.cos(np.minimum(own + angle, np.pi)) - _SLACK
        high = np.cos(np.maximum(own - angle, 0)) + _SLACK
        ranges = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, side="right"))
                  for f, a, b in zip(focus, low, high)]
        narrow = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        first, last = ranges[narrow]
        if last - first > len(self.ids) / 2:
            return None
        rows = self.order[focus[narrow], first:last]
        for i, f in enumerate(focus):
            if i != narrow:
                values = self.directions[f, rows]
                rows = rows[(values >= low[i]) & (values <= high[i])]
        return rows


class Shard:
    """Rows in buckets by length, searched with a rising least score."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = [Bucket(ids[part], labels[part], vectors[part], lengths[part])
                        for part in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS)) if len(part)]

    def search(self, anchor: np.ndarray, label: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of rows with the same label, or another one, that may reach the least score.

        The caller sends that score back after each bucket.
        """
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        direction = anchor / max(length, 1.0)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        least = -np.inf
        for bucket in self.buckets:
            rows = None
            if least > 0:
                if least > length * bucket.longest * (1 + _SLACK):
                    return
                rows = bucket.feasible(direction, focus, least / (length * bucket.longest))
            fits = (bucket.labels if rows is None else bucket.labels[rows]) == label
            rows = np.flatnonzero(fits == same) if rows is None else rows[fits == same]
            least = yield bucket.ids[rows], (bucket.vectors[rows] @ anchor).astype(np.int64)


def _scan(shard: Shard, anchor: np.ndarray, label: int, same: bool, least: float, take) -> None:
    found = shard.search(anchor, label, same)
    try:
        ids, scores = next(found)
        while True:
            least = take(ids, scores)
            ids, scores = found.send(least)
    except StopIteration:
        return


def nearest(shard: Shard, anchor_id: int, anchor: np.ndarray, label: int, size: int) -> Best:
    """The best other rows of the same label."""
    best = Best(size)

    def take(ids: np.ndarray, scores: np.ndarray) -> float:
        other = ids != anchor_id
        best.add(ids[other], scores[other])
        return best.least(-np.inf)

    _scan(shard, anchor, label, True, -np.inf, take)
    return best


def almost(shard: Shard, anchor: np.ndarray, label: int, positive_scores: Sequence[int], size: int) -> list[Best]:
    """For each positive's score, the best rows of other labels within its range of shares."""
    bands = [(-(-LEAST_SHARE * int(p) // 100), LARGEST_SHARE * int(p) // 100, Best(size)) for p in positive_scores]

    def take(ids: np.ndarray, scores: np.ndarray) -> float:
        for low, high, best in bands:
            fits = (scores >= best.least(low)) & (scores >= low) & (scores <= high)
            best.add(ids[fits], scores[fits])
        return min(best.least(low) for low, _, best in bands)

    _scan(shard, anchor, label, False, -np.inf, take)
    return [best for _, _, best in bands]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """Floating point where it holds every score exactly, as it is faster; else whole numbers."""
    largest = [np.sqrt((m.astype(float) ** 2).sum(axis=1)).max(initial=0) for m in (a, b)]
    return np.float64 if largest[0] * largest[1] < 2 ** 52 else np.int64


def _search(anchors: pa.Table, rows: pa.Table, size: int, positives: bool) -> pa.Table:
    """Best rows of one shard for one block of anchors."""
    a, r = _matrix(anchors), _matrix(rows)
    exact = _exact(a, r)
    a, found = a.astype(exact), []
    labels = anchors["label"].to_numpy()
    shard = Shard(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), r.astype(exact))
    if positives:
        for i, anchor_id in enumerate(anchors["vec_id"].to_pylist()):
            best = nearest(shard, anchor_id, a[i], labels[i], size)
            found.append((anchor_id, 0, best))
    else:
        for i, (anchor_id, scores) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["scores"].to_pylist())):
            found += [(anchor_id, p, b) for p, b in zip(scores, almost(shard, a[i], labels[i], scores, size))]
    sizes = [len(best.ids) for _, _, best in found]
    parts = [(best.ids, best.scores) for _, _, best in found] or [(np.zeros(0, np.int64),) * 2]
    return pa.table({
        "anchor_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes),
        "wanted": np.repeat(np.array([f[1] for f in found], np.int64), sizes),
        "id": np.concatenate([p[0] for p in parts]), "score": np.concatenate([p[1] for p in parts])})


def _best_rows(anchors: DataFrame, rows: DataFrame, size: int, positives: bool) -> DataFrame:
    """Search all shards for all anchors, then keep the best of each anchor and wanted score."""
    shards = rows.count() // SHARD_ROWS + 1
    blocks = anchors.count() // BLOCK_ANCHORS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    def search(a: pa.Table, r: pa.Table) -> pa.Table:
        return _search(a, r, size, positives)

    found = (dealt(anchors, "block", blocks, "shard", shards).groupBy("block", "shard")
             .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy("block", "shard"))
             .applyInArrow(search, "anchor_id long, wanted long, id long, score long"))
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and the whole-numbered ``vector`` of every row that can take part."""
    steps = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
             .groupBy("vec_id").agg(F.max(F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector"))).alias("row"))
             .select("vec_id", "row.*"))
    size = known.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0), F.lit(size) - F.size("vector"))
    return known.withColumn("vector", F.concat("vector", padding)) if size else known.limit(0)


def mine(vectors: DataFrame, anchor: Column, work_dir: str, vector: str = "embedding") -> DataFrame:
    """The hardest admissible negatives for every anchor and each of its positives.

    ``anchor`` tells which rows are anchors. An anchor's positives are the other rows of its
    label with the highest scores; negatives are ranked the same way. Rows with a null id,
    label, vector or component, or a component that isn't finite, take no part. Of rows that
    share an id, the one with the largest label and vector counts. Shorter vectors are filled
    up with zeros. Anchors without positives or admissible negatives give no rows, and neither
    does an empty table.
    """
    rows = stored(usable(vectors, vector), f"{work_dir}/rows")
    anchors = stored(rows.filter(anchor), f"{work_dir}/anchors")
    positives = stored(_best_rows(anchors, rows, POSITIVES, True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{work_dir}/positives")
    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    negatives = _best_rows(anchors.join(wanted, "vec_id"), rows, NEGATIVES, False).select(
        "anchor_id", F.col("wanted").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
