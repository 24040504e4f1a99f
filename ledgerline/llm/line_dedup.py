"""Removes lines that many documents share (menus, licences, signatures).

Lines are normalised, hashed and counted by distinct document. A line over the threshold stays only
in the document with the largest id that holds it; every other document is put together again from
its remaining lines, by position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import BLANKS, lookup, saved, whole


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """All rows of ``docs`` with the text cleaned, ``n_lines`` before that and ``n_dropped``.

    A line counts if its key has at least ``min_chars`` characters. Null or empty text is one empty
    line. A text of which no line stays becomes empty. Rows with the same id are one document; those
    with a null id are one document too, which keeps no shared line.
    """
    body = docs.select(F.col(doc_id).alias("__id"), F.xxhash64(whole(text)).alias("__text"),
                       F.posexplode(F.split(whole(text), "\n")).alias("__at", "__line"))
    keys = body.withColumn("__key", line_key(F.col("__line"))).where(F.length("__key") >= min_chars)
    # Two hashes of 64 bits: a chance collision stays unlikely even among 10^12 lines. They are saved,
    # as both the count and the join need them, and are small beside the text.
    keys = saved(keys.select("__id", "__text", "__at", F.xxhash64("__key").alias("__h1"),
                             F.xxhash64(F.lit(1), "__key").alias("__h2")), "line_keys")

    holders = keys.groupBy("__h1", "__h2").agg(
        F.count_distinct(F.struct("__id")).alias("__docs"), F.max("__id").alias("__last"))
    shared = lookup(holders.where(F.col("__docs") >= min_docs).drop("__docs"), "shared_lines")
    dropped = keys.join(shared, ["__h1", "__h2"]).where(~F.col("__id").eqNullSafe(F.col("__last")))
    # A row that occurs twice drops the same lines, so they are listed once.
    cuts = saved(dropped.groupBy("__id", "__text").agg(F.collect_set("__at").alias("__cut")), "cuts")

    split = docs.withColumns({"__lines": F.split(whole(text), "\n"), "__text": F.xxhash64(whole(text))})
    joined = split.join(cuts.withColumnRenamed("__text", "__of").hint("shuffle_hash"),
                        F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__of")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1),
                          F.coalesce("__cut", F.array().cast("array<int>")))
    return joined.withColumns({
        text: F.array_join(F.transform(stay, lambda at: F.get("__lines", at)), "\n"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.coalesce(F.size("__cut"), F.lit(0)).cast("long"),
    }).drop("__lines", "__text", "__id", "__of", "__cut")
