"""A file-based staging area: batch-staged tables, an append-only publish log and metrics history.

Layout below ``root``:

* ``batches/<batch_id>/<attempt>/<table>/row_status=accepted|rejected`` — every validated row of
  one table, written once, so accepted and rejected rows come from the same data.
* ``attempts`` — one row per attempt, added before its first table is written.
* ``published`` — one row per published table: ``table_name, batch_id, attempt, seq``. A table's
  current contents are the accepted rows of its latest entry. A batch publishes all its tables in
  one single-file append, so readers switch from one batch to the next for all tables at once and
  never see a mix after success; a stopped run publishes nothing.
* ``metrics`` — the load-count history, partitioned by ``batch_id``; a rerun of a batch replaces
  only its own partition (dynamic partition overwrite). An existing history can serve as a
  read-only base that the stored batches overlay, so it is never copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import WAREHOUSE_DDL
from ledgerline.session import path_exists

PUBLISH_DDL = "table_name STRING, batch_id STRING, attempt STRING, seq BIGINT"
ATTEMPT_DDL = "batch_id STRING, attempt STRING, seq BIGINT"
STATUS = "row_status"


class StagingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- batch staging -------------------------------------------------------------------------
    def new_attempt(self, batch_id: str) -> str:
        """Registers an attempt at a batch, so that its folder is known whatever becomes of it."""
        attempt = uuid.uuid4().hex
        row = self.spark.createDataFrame([(batch_id, attempt, self._next_seq())], ATTEMPT_DDL)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/attempts")
        return attempt

    def table_path(self, batch_id: str, attempt: str, table: str) -> str:
        return f"{self.root}/batches/{batch_id}/{attempt}/{table}"

    def stage(self, df: DataFrame, batch_id: str, attempt: str, table: str) -> dict:
        """Write one table's validated rows (``reject_reason`` NULL for accepted ones) and return
        its counts, gathered while writing."""
        obs = Observation(f"{table}_{attempt}")
        status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        observed = df.withColumn(STATUS, status).observe(
            obs, F.count(F.lit(1)).alias("rows_queried"),
            F.count_if(F.col("reject_reason").isNull()).alias("rows_inserted"))
        observed.write.mode("overwrite").partitionBy(STATUS).parquet(self.table_path(batch_id, attempt, table))
        got = obs.get
        return {"rows_queried": int(got.get("rows_queried", 0)), "rows_inserted": int(got.get("rows_inserted", 0))}

    def staged(self, batch_id: str, attempt: str, table: str, schema: T.StructType, status: str) -> DataFrame:
        """One staged table's rows of one status, read with its declared schema."""
        full = T.StructType(list(schema.fields) + [T.StructField(STATUS, T.StringType())])
        path = self.table_path(batch_id, attempt, table)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return df.where(F.col(STATUS) == F.lit(status)).drop(STATUS)

    # -- publishing ----------------------------------------------------------------------------
    def _log(self) -> DataFrame:
        path = f"{self.root}/published"
        return self.spark.read.schema(PUBLISH_DDL).parquet(path)

    def _has_log(self) -> bool:
        return path_exists(self.spark, f"{self.root}/published")

    def _next_seq(self) -> int:
        last = self._log().agg(F.max("seq")).first()[0] if self._has_log() else None
        return 0 if last is None else int(last) + 1

    def publish(self, batch_id: str, attempt: str, tables: list[str]) -> None:
        """Make the staged tables of one attempt current, all in one append."""
        seq = self._next_seq()
        rows = [(t, batch_id, attempt, seq) for t in tables]
        self.spark.createDataFrame(rows, PUBLISH_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def current(self) -> dict[str, tuple[str, str]]:
        """table -> (batch_id, attempt) of its latest publish entry (a handful of rows)."""
        if not self._has_log():
            return {}
        latest = self._log().groupBy("table_name").agg(F.max(F.struct("seq", "batch_id", "attempt")).alias("e"))
        return {r["table_name"]: (r["e"]["batch_id"], r["e"]["attempt"]) for r in latest.collect()}

    def read(self, table: str, schema: T.StructType, status: str = "accepted") -> DataFrame:
        """The current contents of a published staging table (or its rejected rows)."""
        cur = self.current()
        if table not in cur:
            return self.spark.createDataFrame([], schema)
        batch_id, attempt = cur[table]
        return self.staged(batch_id, attempt, table, schema, status)

    def superseded(self) -> list[str]:
        """The folders of attempts that no table needs: replaced ones, and ones that failed.

        An attempt that was never published counts as failed once another one that ended after its start was published.
        """
        if not self._has_log():
            return []
        current, ended = set(self.current().values()), self._next_seq()
        attempts = self._log().select("batch_id", "attempt").distinct()  # a few per night
        if path_exists(self.spark, f"{self.root}/attempts"):
            begun = self.spark.read.schema(ATTEMPT_DDL).parquet(f"{self.root}/attempts").where(F.col("seq") < ended)
            attempts = attempts.union(begun.select("batch_id", "attempt")).distinct()
        folders = [f"{self.root}/batches/{batch}/{attempt}" for batch, attempt in attempts.collect() if (batch, attempt) not in current]
        return sorted(folder for folder in folders if path_exists(self.spark, folder))

    # -- metrics history -----------------------------------------------------------------------
    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics"

    def _has_metrics(self) -> bool:
        return path_exists(self.spark, self.metrics_path)

    def write_batch_metrics(self, rows: DataFrame) -> None:
        """Replace this batch's entries in the history and leave every other batch as stored."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.metrics_path))

    def metrics(self) -> DataFrame:
        """The batches written to this store's history."""
        if not self._has_metrics():
            return self.spark.createDataFrame([], WAREHOUSE_DDL["etl_metrics"])
        df = self.spark.read.schema(WAREHOUSE_DDL["etl_metrics"]).parquet(self.metrics_path)
        return df.select("batch_id", "recorded_at", "source", "table_name", "rows_queried", "rows_inserted")

    def history(self, base: DataFrame | None = None) -> DataFrame:
        """The full metrics history: ``base`` (an existing history, read-only) with every batch
        written here replacing that batch's rows in it."""
        stored = self.metrics()
        if base is None:
            return stored
        written = stored.select("batch_id").distinct()
        return base.join(written, "batch_id", "left_anti").unionByName(stored)
