"""Persistent tables kept across nights: the commission-item history and extract watermarks.

The item history is a Parquet table whose partitions (accounting months) are versioned on their
own: ``v=<n>/_part=<month>/`` folders hold data and ``_versions`` lists which version of each
month is current. A night rewrites only the months it touches (months of its rows, and months
whose rows of its item ids it replaces) into a new version folder, then lists them; other months
are never copied. A stopped merge lists nothing, so the current table is unchanged, and the
next attempt writes the same version again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import ntz_literal
from ledgerline.session import new_run_dir, path_exists

WATERMARK_DDL = "source STRING, watermark TIMESTAMP_NTZ, seq BIGINT"


PART = "_part"


class VersionedTable:
    """A Parquet table versioned per partition; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_column: str = "run_ym"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column

    def part(self) -> Column:
        """The partition a row belongs to. Any NULL value maps to its own partition; sharing a
        partition with the empty text would only make that partition larger."""
        return F.concat(F.lit("p"), F.coalesce(F.col(self.partition_column).cast("string"), F.lit("")))

    def _entries(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.path}/_versions"):
            return None
        return self.spark.read.schema(f"{PART} STRING, v BIGINT").parquet(f"{self.path}/_versions")

    def current_version(self) -> int | None:
        entries = self._entries()
        return None if entries is None else entries.agg(F.max("v")).first()[0]

    def current(self) -> DataFrame:
        """The current rows with their partition column ``_part``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("v", T.LongType()), T.StructField(PART, T.StringType())])
        entries = self._entries()
        if entries is None:
            return self.spark.createDataFrame([], full).drop("v")
        # One entry per accounting month: a short list at any data volume. As literals on the partition
        # columns they reach the scan, which then opens no file of an earlier version.
        latest = entries.groupBy(PART).agg(F.max("v").alias("v")).collect()
        versions = sorted({row.v for row in latest})
        stored = self.spark.read.schema(full).option("basePath", self.path).parquet(*[f"{self.path}/v={v}" for v in versions])
        return stored.where(F.concat_ws("/", "v", PART).isin([f"{row.v}/{row[PART]}" for row in latest])).drop("v")

    def read(self) -> DataFrame:
        return self.current().select(*self.schema.fieldNames())

    def superseded(self) -> list[str]:
        """The version folders that hold no month's current rows any more."""
        entries = self._entries()
        if entries is None:
            return []
        last = entries.groupBy(PART).agg(F.max("v").alias("v"))
        old = entries.select("v").distinct().join(last, "v", "left_anti").collect()  # one per night
        return [f"{self.path}/v={v}" for v in sorted(row.v for row in old)]

    def write_partitions(self, rows: DataFrame, parts: list[str]) -> int:
        """Write ``rows`` (with ``_part``) as the new contents of ``parts``; returns the version."""
        v = self.current_version()
        nxt = 0 if v is None else v + 1
        # Writing by partition sorts all rows of a task. After joins such a task would hold their sorted rows too, so the
        # rows move to tasks of their own, of a bounded size and with few partitions each, however large one of them is.
        rows = rows.select(*self.schema.fieldNames(), PART).hint("rebalance", PART)
        rows.write.mode("overwrite").partitionBy(PART).parquet(f"{self.path}/v={nxt}")
        # The partitions switch to the new version only after its data is fully written.
        entries = self.spark.createDataFrame([(p, nxt) for p in parts], f"{PART} STRING, v BIGINT")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return nxt


def merge_by_key(history: DataFrame, night: DataFrame, key: str) -> DataFrame:
    """Rows of ``night`` replace all history rows sharing their key; other history rows stay."""
    keys = night.select(key).where(F.col(key).isNotNull()).distinct()
    kept = history.join(keys, key, "left_anti")
    return kept.unionByName(night.select(*history.columns))


def merge_night(table: VersionedTable, night: DataFrame, key: str = "commission_item_id") -> DataFrame:
    """Upsert one night's staged rows into the persistent table; returns the new current table.

    The months touched are found from the night's rows and from a two-column scan (key and month)
    of the history for the night's keys; only those months are read in full and rewritten.
    """
    current, spark = table.current(), table.spark
    night = night.select(*table.schema.fieldNames(), table.part().alias(PART))
    # Three steps need the night's rows: they are made once.
    staged = f"{new_run_dir(spark, 'night')}/rows"
    night.write.parquet(staged)
    night = spark.read.schema(night.schema).parquet(staged)
    keys = night.select(key).where(F.col(key).isNotNull()).distinct()
    moved = current.select(key, PART).join(keys, key, "left_semi").select(PART)
    # One value per accounting month touched: a short list at any data volume.
    parts = sorted(r[0] for r in moved.union(night.select(PART)).distinct().collect())
    if not parts:
        return table.read()
    touched = current.where(F.col(PART).isin(parts))
    table.write_partitions(merge_by_key(touched, night, key), parts)
    return table.read()


class WatermarkStore:
    """Per-source high-water marks of incremental extracts, kept as an append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(WATERMARK_DDL).parquet(self.path)

    def get(self, source: str) -> dt.datetime | None:
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("source") == F.lit(source)).agg(F.max(F.struct("seq", "watermark")).alias("m")).first()
        return None if row is None or row["m"] is None else row["m"]["watermark"]

    def set(self, source: str, watermark: dt.datetime) -> None:
        log = self._log()
        seq = 0 if log is None else (log.agg(F.max("seq")).first()[0] or 0) + 1
        self.spark.createDataFrame([(source, watermark, seq)], WATERMARK_DDL).coalesce(1).write.mode("append").parquet(self.path)


def incremental_extract(spark: SparkSession, extract: DataFrame, ts_column: str, store: WatermarkStore, source: str,
                        out_path: str) -> DataFrame:
    """Write the extract rows changed after the stored watermark, then advance the watermark to
    the newest change written. Rows with a NULL change time are never selected. A stop before the
    watermark is stored leaves it where it was, so the next run selects the same rows again."""
    mark = store.get(source)
    selected = extract.where(F.col(ts_column) > ntz_literal(mark)) if mark is not None \
        else extract.where(F.col(ts_column).isNotNull())
    selected.write.mode("overwrite").parquet(out_path)
    written = spark.read.schema(selected.schema).parquet(out_path)
    newest = written.agg(F.max(ts_column)).first()[0]
    if newest is not None and (mark is None or newest > mark):
        store.set(source, newest)
    return written
