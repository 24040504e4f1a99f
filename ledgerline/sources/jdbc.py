"""Relational sources and sinks over JDBC.

The warehouse scan runs an extract query on the remote database as a ``dbtable`` subquery, split
into ``num_partitions`` ranges of a numeric column so that executors read in parallel (a plain
``query`` option cannot be partitioned). The bulk load inserts by column name in batches,
with one transaction per partition, and counts the rows it wrote while writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def jdbc_query_scan(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """All rows of ``query`` on the remote database, in its column order, read in parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) extract_rows")
              .option("partitionColumn", partition_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_bulk_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   batch_size: int = 2000, max_connections: int | None = None, replace: bool = True) -> int:
    """Insert ``df`` into ``table`` by column name, ``batch_size`` rows per batch.

    With ``replace`` the table is emptied first (truncate, keeping its definition). Returns the
    number of rows written; 0 for empty input. ``max_connections`` caps the parallel writers.
    """
    obs = Observation(f"jdbc_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if max_connections:
        observed = observed.coalesce(max_connections)
    writer = (observed.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode("overwrite" if replace else "append"))
    if replace:
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get.get("rows", 0))
