"""Exact duplicates by progressive refinement.

Documents are grouped by the length of their text, then by a hash of its beginning, and only those
that still share both are hashed in full. Texts are equal when they are identical after each run of
white space is replaced by one blank; null counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import BLANK_RUN, lookup, saved, whole

#: Characters at the beginning of a text that the second step hashes.
HEAD_CHARS = 256


def normalised(text: str) -> Column:
    return F.regexp_replace(whole(text), BLANK_RUN, " ")


def find_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (smallest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    Rows that repeat an id and its text are copies too; all rows of the smallest id are marked as kept,
    and :func:`drop_exact_copies` leaves one of them. A null id never wins against another one. An
    empty table gives an empty result.
    """
    body = F.col("__body")
    sized = docs.select(F.col(doc_id), normalised(text).alias("__body"))
    sized = sized.withColumns({"__length": F.length(body), "__head": F.xxhash64(F.substring(body, 1, HEAD_CHARS))})

    # First by length, then by length and head; what is alone in either step is unique.
    lengths = saved(sized.groupBy("__length", "__head").agg(F.count(F.lit(1)).alias("__n")), "lengths")
    crowded = lengths.groupBy("__length").agg(F.sum("__n").alias("__all")).where("__all > 1").select("__length")
    heads = lookup(lengths.where("__n > 1").join(crowded, "__length").select(
        "__length", "__head", F.lit(True).alias("__shared")), "heads")

    # Only rows that share both meet by their whole text. The digest of the others is for the caller.
    hashed = saved(sized.join(heads, ["__length", "__head"], "left").select(
        doc_id, "__shared", F.sha2(body, 256).alias("text_sha256")), "hashed")
    groups = hashed.where("__shared").groupBy(F.col("text_sha256").alias("__full")).agg(
        F.min(doc_id).alias("__keep"), F.count(F.lit(1)).alias("__size"))
    found = hashed.join(lookup(groups.where("__size > 1"), "groups"),
                        F.col("__shared") & (F.col("text_sha256") == F.col("__full")), "left")
    keep = F.when(F.col("__size").isNull(), F.col(doc_id)).otherwise(F.col("__keep"))
    return found.select(doc_id, keep.alias("keep_id"), F.coalesce("__size", F.lit(1).cast("long")).alias("group_size"),
                        F.col(doc_id).eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    kept = find_exact_copies(docs, doc_id, text).where("kept").select(
        F.col(doc_id).alias("__id"), F.col("text_sha256").alias("__text")).distinct()
    marked = docs.withColumn("__full", F.sha2(normalised(text), 256)).dropDuplicates([doc_id, "__full"])
    return marked.join(kept, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__full") == F.col("__text")),
                       "left_semi").select(docs.columns)
