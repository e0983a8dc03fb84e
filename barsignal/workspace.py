"""A run's working tables, written once to the shared folder and read back.

Jobs built from several steps (clean bars, feature table, examples) write each
step's result as a Parquet table and read it back. That cuts the lineage, so
a lost executor costs one stage, not the whole chain. It also lets every later
step scan only the columns and partitions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.operators import bars as B
from barsignal.operators import dataset as D
from barsignal.operators import indicators as I
from barsignal.operators.series import DEFAULT_BLOCK_ROWS
from barsignal.schemas import (
    DEFAULT_FEATURES, HORIZON_ROWS, PERIODS, RETURN_ROWS, TRAIN_FRACTION, WARMUP_ROWS,
)
from barsignal.session import new_work_dir, read_table


class Workspace:
    """Input tables of one folder plus the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                 block_rows: int = DEFAULT_BLOCK_ROWS, job: str = "run"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work_dir = work_dir or new_work_dir(spark, job)
        self.block_rows = block_rows
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def once(self, name: str, build, partition_by: Sequence[str] = ()) -> DataFrame:
        if name in self._written:
            return self.read(name)
        return self.write(name, build(), partition_by)

    # -- bars ---------------------------------------------------------------
    def chosen(self, bars: DataFrame | None = None) -> DataFrame:
        """Chosen bar per key, written partitioned by status (kept / quarantined)."""
        return self.once("bars_chosen", lambda: B.choose_bars(
            bars if bars is not None else self.table("bars")), ["status"])

    def clean(self) -> DataFrame:
        return B.clean_from_chosen(self.chosen())

    def quarantine(self) -> DataFrame:
        return B.quarantine_from_chosen(self.chosen())

    # -- features -----------------------------------------------------------
    def features(self, horizon: int = HORIZON_ROWS, clean: DataFrame | None = None,
                 name: str | None = None) -> DataFrame:
        name = name or f"features_h{horizon}"
        return self.once(name, lambda: I.feature_table(
            clean if clean is not None else self.clean(), periods=PERIODS,
            return_rows=RETURN_ROWS, horizon=horizon, block_rows=self.block_rows))

    def split(self, features: DataFrame, warmup: int = WARMUP_ROWS,
              train_fraction: float = TRAIN_FRACTION) -> DataFrame:
        usable = D.complete_rows(features, warmup)
        return D.chronological_split(usable, train_fraction, self.block_rows)

    def examples(self, features: DataFrame, warmup: int = WARMUP_ROWS,
                 train_fraction: float = TRAIN_FRACTION,
                 feature_names: Sequence[str] = DEFAULT_FEATURES, scaling: str = "row_zscore",
                 name: str = "examples") -> DataFrame:
        """Labelled examples, written partitioned by split."""
        return self.once(name, lambda: D.training_examples(
            self.split(features, warmup, train_fraction), feature_names, scaling), ["split"])


def train_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("split") == D.TRAIN)


def test_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("split") == D.TEST)
