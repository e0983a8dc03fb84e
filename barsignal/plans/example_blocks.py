"""Training examples packed into matrices, for fits that pass over them many times.

Every epoch reads all examples. Rows of arrays are slow to read again and again, so they are
packed once into blocks of some thousand, each a matrix of doubles that Spark keeps as it is.
A pass is then a few matrix operations per block. One pass serves many models: each task sums
up its blocks for the models that learn from them, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
#: Rows that a task holds back to fill up the blocks of many keys.
HELD_ROWS = 32 * BLOCK_ROWS


def _block(rows: list[np.ndarray]) -> tuple[int, bytes]:
    """Label and features as rows of a matrix; trailing features that are 0 throughout are left out."""
    matrix = np.hstack(rows)
    height = int(np.flatnonzero(matrix.any(axis=1)).max(initial=0)) + 1
    return height, matrix[:height].tobytes()


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the examples of one key each, from batches of key, label and features."""
    held: dict[object, list[np.ndarray]] = {}
    sizes: dict[object, int] = {}

    def blocks(keys: list) -> pa.RecordBatch:
        packed = [_block(held.pop(key)) for key in keys]
        for key in keys:
            del sizes[key]
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array([h for h, _ in packed], pa.int32()),
                                           pa.array([b for _, b in packed], pa.binary())], ["key", "height", "block"])

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        keys = batch.column(0).dictionary_encode()
        code = keys.indices.to_numpy()
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])[:, np.argsort(code, kind="stable")]
        ends = np.cumsum(np.bincount(code, minlength=len(keys.dictionary)))
        for key, end, start in zip(keys.dictionary.to_pylist(), ends, [0, *ends]):
            held.setdefault(key, []).append(rows[:, start:end])
            sizes[key] = sizes.get(key, 0) + int(end - start)
            if sizes[key] >= BLOCK_ROWS:
                yield blocks([key])
        if sum(sizes.values()) >= HELD_ROWS:
            yield blocks(list(held))
    if held:
        yield blocks(list(held))


def block_sums(rows: np.ndarray, w: np.ndarray, b: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """For each model: m, sum c*loss, sum c*(p-y)*x_i, sum c*(p-y) over the rows of one block."""
    y, x = rows[0], rows[1:]
    z = w[:, :len(x)] @ x + b[:, None]
    e = np.exp(-np.abs(z))
    error = np.where(z >= 0, 1.0, e) / (1.0 + e) - y
    loss = np.maximum(z, 0.0) - y * z + np.log1p(e)
    if (pos != 1).any() or (neg != 1).any():
        c = np.where(y == 1, pos[:, None], neg[:, None])
        error, loss = c * error, c * loss
    sums = np.zeros((len(w), w.shape[1] + 3))
    sums[:, 0], sums[:, 1], sums[:, -1] = len(y), loss.sum(axis=1), error.sum(axis=1)
    sums[:, 2:2 + len(x)] = error @ x.T
    return sums


class ExampleBlocks:
    """The packed examples, kept by Spark for the life of a fit.

    ``models``: for each value of the column ``key``, the numbers of the models that learn from
    its examples. Without a key, model 0 learns from all.
    """

    def __init__(self, examples: DataFrame, dim: int, key: str | None = None,
                 models: Mapping[object, np.ndarray] | None = None):
        self.members = examples.sparkSession.sparkContext.broadcast(models or {0: np.array([0])})
        keys = F.col(key) if key else F.lit(0)
        columns = [F.col("label"), *[F.col("features")[i] for i in range(dim)]]
        rows = examples.select(keys.alias("key"), *[c.cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
        kind = rows.schema["key"].dataType.simpleString()
        packed = rows.filter(F.col("key").isNotNull()).mapInArrow(pack, f"key {kind}, height int, block binary")
        self.blocks = packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> "ExampleBlocks":
        return self

    def __exit__(self, *exc) -> None:
        self.blocks.unpersist()
        self.members.unpersist()

    def sums(self, w: np.ndarray, b: np.ndarray, pos: np.ndarray, neg: np.ndarray,
             live: np.ndarray | None = None) -> np.ndarray:
        """One pass: a row of sums, as ``block_sums`` gives them, for each model; 0 unless ``live``."""
        members, live = self.members, np.ones(len(w), dtype=bool) if live is None else live

        def partial(blocks: Iterator[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
            total: dict[object, np.ndarray] = {}
            chosen: dict[object, np.ndarray] = {}
            with np.errstate(all="ignore"):
                for key, height, block in blocks:
                    if key not in chosen:
                        own = members.value.get(key, np.array([], dtype=int))
                        chosen[key] = own[live[own]]
                    if len(own := chosen[key]):
                        rows = np.frombuffer(block).reshape(height, -1)
                        total[key] = total.get(key, 0) + block_sums(rows, w[own], b[own], pos[own], neg[own])
            if not total:
                return []
            model, at = np.unique(np.concatenate([chosen[key] for key in total]), return_inverse=True)
            sums = np.zeros((len(model), w.shape[1] + 3))
            np.add.at(sums, at, np.concatenate(list(total.values())))
            return [(model, sums)]

        whole = np.zeros((len(w), w.shape[1] + 3))
        for model, sums in self.blocks.mapPartitions(partial).collect():
            whole[model] += sums
        return whole
