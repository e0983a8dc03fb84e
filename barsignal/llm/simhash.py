"""SimHash fingerprints and the groups that near-equal fingerprints form.

Fingerprints are compared exactly, by vantage-point partitioning of Hamming space.
A node of the tree holds a vantage fingerprint v and a radius m. By the triangle
inequality two fingerprints at most r bits apart differ by at most r in their
distance to v, so each such pair lies wholly within ``distance <= m + r`` or wholly
within ``distance > m``. Both parts overlap in a shell of r bits, and every pair
meets in at least one leaf. Leaves are searched side by side and report a spanning
forest of their links, never all pairs; the forests are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.llm.rows import shuffle_partitions, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints that one leaf of the distributed tree should hold.
LEAF_ROWS = 30_000
#: Distinct fingerprints from which the tree's vantage points and radii are chosen.
TREE_SAMPLE = 20_000
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII rules only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = [fingerprint(t, shingle_words) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"],
                                "fingerprint": np.array(values, dtype=np.uint64).view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, fingerprint long")


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage).astype(np.int16)


def build_tree(sample: np.ndarray, leaves: float, max_bits: int, seed: int = 7) -> list[tuple]:
    """Nodes ``(vantage, radius, near child, far child)``; a negative child -k-1 is leaf k.

    The sample is split until a leaf holds about ``1 / leaves`` of it, or until no
    vantage point separates what is left.
    """
    rng, nodes, n_leaves = np.random.default_rng(seed), [], 0
    stop = max(16.0, len(sample) / max(leaves, 1))

    def grow(part: np.ndarray) -> int:
        nonlocal n_leaves
        if len(part) > stop:
            for vantage in rng.choice(part, size=4):
                far = _distances(part, vantage)
                radius = int(np.median(far)) - (max_bits + 1) // 2
                near_rows, far_rows = part[far <= radius + max_bits], part[far > radius]
                if max(len(near_rows), len(far_rows)) <= 0.9 * len(part):
                    at = len(nodes)
                    nodes.append(None)
                    nodes[at] = (int(vantage), radius, grow(near_rows), grow(far_rows))
                    return at
        n_leaves += 1
        return -n_leaves

    root = grow(sample)
    return nodes if root >= 0 else []


def route(prints: np.ndarray, nodes: list[tuple], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves that they belong to; rows near a boundary belong to several."""
    if not nodes:
        return np.arange(len(prints)), np.zeros(len(prints), dtype=np.int32)
    rows, leaves, todo = [], [], [(0, np.arange(len(prints)))]
    while todo:
        at, own = todo.pop()
        if at < 0:
            rows.append(own)
            leaves.append(np.full(len(own), -at - 1, dtype=np.int32))
            continue
        vantage, radius, near, far = nodes[at]
        distance = _distances(prints[own], np.uint64(vantage))
        todo += [(near, own[distance <= radius + max_bits]), (far, own[distance > radius])]
    return np.concatenate(rows), np.concatenate(leaves)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint, the first one of its linked group (as an index)."""
    label = np.arange(len(prints))
    nodes = build_tree(prints, len(prints) / BLOCK, max_bits)
    rows, leaves = route(prints, nodes, max_bits)
    order = np.argsort(leaves, kind="stable")
    rows, bounds = rows[order], np.flatnonzero(np.diff(leaves[order])) + 1
    for leaf in np.split(rows, bounds):
        own = prints[leaf]
        for i in range(0, len(own), BLOCK):
            for j in range(i, len(own), BLOCK):
                near = np.bitwise_count(own[i:i + BLOCK, None] ^ own[None, j:j + BLOCK]) <= max_bits
                a, b = np.nonzero(near)
                a, b = leaf[a + i], leaf[b + j]
                fresh = label[a] != label[b]
                if fresh.any():
                    label = roots(len(prints), np.concatenate([np.arange(len(prints)), a[fresh]]),
                                  np.concatenate([label, b[fresh]]))
    return label


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``root``: the smallest node that it reaches over ``links`` (a, b).

    Alternating star steps: each joins a node's neighbours to the smallest of them.
    Every step is an aggregate and a join whose large keys Spark can split, and is
    written, so a lost executor costs one step. Nodes without links are left out.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), f"{work_dir}/links")
    before, step = state(edges), 0
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = stored(both.join(lowest, "a").filter("b > a and b <> low")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                       f"{work_dir}/large-{step}")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(lowest, "a").filter("b <> low")
                       .select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
                       f"{work_dir}/small-{step}")
        after, step = state(edges), step + 1
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, work_dir: str, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    ``doc_id`` reachable over links. A null text is an empty one; texts without words
    have fingerprint zero and link like any other. Equal fingerprints are compared once,
    however many documents share them. An empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle_words), f"{work_dir}/fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      f"{work_dir}/distinct")
    n = distinct.count()
    near = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, TREE_SAMPLE / max(n, 1)))
    sample = distinct.filter(near).select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64)
    nodes = build_tree(np.sort(sample).view(np.uint64), n / LEAF_ROWS, max_bits) if n > LEAF_ROWS else []

    def to_leaves(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, leaves = route(part["fingerprint"].to_numpy(np.int64).view(np.uint64), nodes, max_bits)
            yield part.iloc[rows].assign(leaf=leaves)

    def leaf_links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first_id")
        ids = part["first_id"].to_numpy(np.int64)
        first = link(part["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        linked = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    links = (distinct.mapInPandas(to_leaves, "fingerprint long, first_id long, leaf int")
             .repartition(shuffle_partitions(spark), "leaf")  # small rows, long work: keep tasks apart
             .groupBy("leaf").applyInPandas(leaf_links, "a long, b long"))
    found = components(links, f"{work_dir}/components")
    groups = distinct.join(found, distinct["first_id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint_column: str) -> Column:
    return F.lower(F.lpad(F.hex(F.col(fingerprint_column)), 16, "0"))
