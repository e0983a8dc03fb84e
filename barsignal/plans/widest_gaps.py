"""The greatest difference between two distributions, for many columns and models in few passes.

The difference between the shares of old and new rows up to a value is greatest at some value.
Rows are first counted in bins, for all columns at once and with one matrix product for all
models. That bounds the difference inside every bin, so that only the values of bins in which it
may be greater than at the end of any bin are moved and put in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.columns import col
from barsignal.workspace import Workspace

BINS = 2048
#: Neighbouring bins whose values are put in order together.
BINS_TOGETHER = 16
#: Rows that a task works on at once.
HELD_ROWS = 1 << 17


@dataclass(frozen=True)
class Comparison:
    """Old and new rows of one column, as one model sees them.

    Rows come with their age and with bits that tell what they can be used for. They are old up
    to the age ``old_upto``; only rows with bit ``needs`` count (None: all).
    """
    column: int
    old_upto: int
    needs: int | None

    def sides(self, age: np.ndarray, usable: np.ndarray) -> np.ndarray:
        """Whether rows count as old (first row) and as new."""
        counts = np.ones(len(age), dtype=bool) if self.needs is None else usable >> self.needs & 1 == 1
        return np.stack([counts & (age <= self.old_upto), counts & (age > self.old_upto)])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of about ``HELD_ROWS`` rows at a time; missing numbers become NaN."""
    held, rows = [], 0

    def columns() -> list[np.ndarray]:
        return [c.to_numpy() for c in pa.Table.from_batches(held).columns]

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= HELD_ROWS:
            yield columns()
            held, rows = [], 0
    if rows:
        yield columns()


def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced ones of the ordered numbers of each column, for some rows at a time."""
    for _, _, *values in gathered(batches):
        ordered = [np.sort(x[~np.isnan(x)]) for x in values]
        at = [np.linspace(0, len(x) - 1, min(len(x), BINS)).astype(int) for x in ordered]
        own = [(i, x[k].tobytes()) for i, (x, k) in enumerate(zip(ordered, at)) if len(x)]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in own], pa.int32()), pa.array([b for _, b in own], pa.binary())],
                                         ["column", "marks"])


def spaced(part: pd.DataFrame) -> pd.DataFrame:
    """Edges of a column's bins, with about as many rows each. They don't change what is found, only how fast."""
    ordered = np.sort(np.frombuffer(b"".join(part["marks"])))
    edges = np.unique(ordered[np.linspace(0, len(ordered) - 1, BINS).astype(int)])
    return pd.DataFrame({"column": part["column"].iloc[:1], "edges": [edges.tobytes()]})


def _kinds(age: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of age and usable bits, and each row's pair."""
    pairs, kind = np.unique(usable << 8 | age, return_inverse=True)
    return pairs & 255, pairs >> 8, kind


def _count(edges: list[np.ndarray], comparisons: Sequence[Comparison]):
    """Per comparison, the old and new rows of a task in each bin."""
    own = [[i for i, c in enumerate(comparisons) if c.column == column] for column in range(len(edges))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((BINS + 1, 2 * len(members))) for members in own]
        for age, usable, *values in gathered(batches):
            ages, bits, kind = _kinds(age, usable)
            for column, value in enumerate(values):
                cell = np.searchsorted(edges[column], value) * len(ages) + kind
                table = np.bincount(cell, minlength=(BINS + 1) * len(ages)).reshape(-1, len(ages))
                sides = np.concatenate([comparisons[i].sides(ages, bits) for i in own[column]])
                totals[column] += table.astype(float) @ sides.T.astype(float)
        rows = [(i, np.ascontiguousarray(total[:, 2 * k:2 * k + 2].T).astype(np.int64).tobytes())
                for members, total in zip(own, totals) for k, i in enumerate(members)]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())],
                                         ["comparison", "counts"])

    return count


def bounded(part: pd.DataFrame) -> pd.DataFrame:
    """The rows of a comparison, the greatest gap at the end of a bin, and the bins that may exceed it."""
    counts = sum(np.frombuffer(x, dtype=np.int64) for x in part["counts"]).reshape(2, -1)
    through, (old, new) = counts.cumsum(axis=1), counts.sum(axis=1).tolist()
    before, gap, bins = through - counts, None, np.array([], dtype=np.int64)
    if old and new:
        upto, under = (x / np.array([[old], [new]]) for x in (through, before))
        gap = float(np.abs(upto[0] - upto[1]).max())
        bins = np.flatnonzero((np.maximum(upto[0] - under[1], upto[1] - under[0]) > gap) & counts.any(axis=0))
    return pd.DataFrame({"comparison": part["comparison"].iloc[:1], "old_rows": old, "new_rows": new, "gap": pd.array([gap], "Float64"),
                         "bins": [bins.tobytes()], "before": [np.ascontiguousarray(before[:, bins]).tobytes()]})


def _pick(edges: list[np.ndarray], wanted: np.ndarray):
    """The values in the wanted bins of each column, equal ones of a kind counted together."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for age, usable, *values in gathered(batches):
            kinds, rows = usable << 8 | age, []
            for column, value in enumerate(values):
                kept = np.flatnonzero(wanted[column][np.searchsorted(edges[column], value)])
                if not len(kept):
                    continue
                kept = kept[np.lexsort((kinds[kept], value[kept]))]
                v, kind = value[kept], kinds[kept]
                same = (kind[1:] == kind[:-1]) & ((v[1:] == v[:-1]) | np.isnan(v[:-1]))
                first = np.flatnonzero(np.concatenate([[True], ~same]))
                part = np.searchsorted(edges[column], v[first]) // BINS_TOGETHER
                cuts = np.flatnonzero(np.diff(part)) + 1
                packed = (np.split(x, cuts) for x in (v[first], kind[first], np.diff([*first, len(kept)]).astype(np.int32)))
                rows += [(column, part, *(x.tobytes() for x in own)) for part, *own in zip(part[[0, *cuts]].tolist(), *packed)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), PICKED)], schema=PICKED)

    return pick


PICKED = pa.schema([("column", pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in ("value", "kind", "n"))])


def _measure(comparisons: Sequence[Comparison], edges: list[np.ndarray], open_bins: dict[tuple[int, int], list[tuple]]):
    """The greatest gap at the values of some neighbouring bins, for each comparison that may have it there."""
    def measure(group: pd.DataFrame) -> pd.DataFrame:
        column, part = int(group["column"].iloc[0]), int(group["part"].iloc[0])
        value, kind, n = (np.frombuffer(b"".join(group[c]), dtype=x) for c, x in (("value", float), ("kind", np.int64), ("n", np.int32)))
        different, place = np.unique(value, return_inverse=True)
        at, found = np.searchsorted(edges[column], different) - part * BINS_TOGETHER, []
        first = np.searchsorted(at, np.arange(BINS_TOGETHER))
        for i, before, rows in open_bins[column, part]:
            sides = np.stack([np.bincount(place, weights=side * n, minlength=len(different))
                              for side in comparisons[i].sides(kind & 255, kind >> 8)])
            upto = np.hstack([np.zeros((2, 1)), sides.cumsum(axis=1)])
            # Bins that can't have the greatest gap are NaN before, so also in here.
            old, new = (upto[:, 1:] + (before - upto[:, first])[:, at]) / rows
            found.append((i, float(np.nanmax(np.abs(old - new)))))
        return pd.DataFrame(found, columns=["comparison", "gap"])

    return measure


def widest_gaps(ws: Workspace, rows: DataFrame, columns: Sequence[str], comparisons: Sequence[Comparison]) -> DataFrame:
    """For each comparison its old and new rows, and the greatest gap between their shares up to any value.

    ``rows``: ``age`` (up to 255), ``usable`` (up to 55 bits) and the numbers to compare, read in
    three passes. Returns ``comparison`` (its place in the list), ``old_rows``, ``new_rows`` and
    ``gap``, which is NULL without old or without new rows.
    """
    rows = rows.select(F.col("age").cast("long"), F.col("usable").cast("long"), *[col(c) for c in columns])
    edges = [np.array([])] * len(columns)
    for column, found in rows.mapInArrow(marks, "column int, marks binary").groupBy("column").applyInPandas(
            spaced, "column int, edges binary").collect():
        edges[column] = np.frombuffer(found)
    counts = rows.mapInArrow(_count(edges, comparisons), "comparison int, counts binary")
    bounds = ws.write("gap_bounds", counts.groupBy("comparison").applyInPandas(
        bounded, "comparison int, old_rows long, new_rows long, gap double, bins binary, before binary"))
    wanted, open_bins = np.zeros((len(columns), BINS + 1), dtype=bool), {}
    for r in bounds.filter("length(bins) > 0").collect():
        column, bins = comparisons[r["comparison"]].column, np.frombuffer(r["bins"], dtype=np.int64)
        wanted[column, bins] = True
        before = np.full((2, BINS + BINS_TOGETHER), np.nan)
        before[:, bins] = np.frombuffer(r["before"], dtype=np.int64).reshape(2, -1)
        for part in np.unique(bins // BINS_TOGETHER).tolist():
            own = before[:, part * BINS_TOGETHER:(part + 1) * BINS_TOGETHER]
            open_bins.setdefault((column, part), []).append((r["comparison"], own, np.array([[r["old_rows"]], [r["new_rows"]]])))
    picked = rows.mapInArrow(_pick(edges, wanted), "column int, part int, value binary, kind binary, n binary")
    # Written, so that nothing after it is planned together with the scoring of the rows.
    inside = ws.write("gaps_inside", picked.groupBy("column", "part").applyInPandas(
        _measure(comparisons, edges, open_bins), "comparison int, gap double"))
    ends = bounds.select("comparison", "old_rows", "new_rows", "gap")
    return ends.unionByName(inside, allowMissingColumns=True).groupBy("comparison").agg(
        F.max("old_rows").alias("old_rows"), F.max("new_rows").alias("new_rows"), F.max("gap").alias("gap"))
