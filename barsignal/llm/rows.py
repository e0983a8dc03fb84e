"""Helpers shared by the corpus operators: stored steps and gapless numbering."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder.

    Python workers on this machine look for the package where it was imported from;
    other machines need it installed or sent along with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a step to the shared folder and read it back, so that later steps never redo it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... without gaps within each (non-null) key.

    A key may hold any share of all rows, so no window spans a whole key. Rows
    are dealt into hash cells; each cell is numbered on its own and shifted by
    the row counts of the key's earlier cells. ``order`` should tell rows apart;
    rows equal in it share a cell and take their positions in any order.
    """
    cells = max(8, shuffle_partitions(df.sparkSession))
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    by_cell = [*keys, "_cell"]
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(*by_cell).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*by_cell, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift")))
    within = F.row_number().over(Window.partitionBy(*by_cell).orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(shifts, by_cell)
            .withColumn(name, (F.col("_within") + F.col("_shift")).cast("long"))
            .drop("_cell", "_within", "_shift"))
