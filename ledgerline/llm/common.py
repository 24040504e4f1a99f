"""What the corpus operators share.

Every operator takes and returns DataFrames. Columns that an operator adds replace input columns
of the same name; names that begin with two underscores are reserved for its own work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

#: The white space of plain text: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

#: A lookup table of up to this many narrow rows (some 20 MB) is sent to every executor.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table below the cluster's shared folder and read again.

    This cuts the lineage: a lost executor repeats a read, not the work before it.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, name: str) -> DataFrame:
    """A saved table of narrow rows to join with: broadcast only if its counted rows are few.

    Beyond that, Spark shuffles both sides. As the table is read from files, both sides are plain
    exchanges, whose large partitions Spark splits at run time, so a hot key is no single task.
    """
    table = saved(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def whole(text: str) -> Column:
    """The text column; null counts as empty."""
    return F.coalesce(F.col(text), F.lit(""))
