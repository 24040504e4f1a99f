"""Warehouse and landed-table sources, read with declared schemas.

A source folder holds one Parquet dataset per table (``<dir>/<table>.parquet``). Reads declare
their schema, so column pruning and filters reach the Parquet scan and an empty table keeps its
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import WAREHOUSE_DDL
from ledgerline.session import is_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(WAREHOUSE_DDL[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """The path of a table for ``readStream``, be it a file, a folder of files or a partitioned folder.

    A stream takes a plain path for a folder, whose partitions it then knows. A single file has to be
    named by a pattern, here one that only this name fits.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return path if is_folder(spark, path) else f"{path[:-1]}[t]"


class Tables:
    """Lazy access to the landed tables of a source folder: ``tables['wh_run']``."""

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        """Whether the table was given or read already."""
        return name in self._frames

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.source_dir, frames)

    def register_views(self, names=None) -> None:
        """Register tables as temporary views so that extract queries can name them in SQL."""
        for name in names or WAREHOUSE_DDL:
            self[name].createOrReplaceTempView(name)
