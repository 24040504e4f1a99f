"""Mixes sources to target weights by repeating and sampling documents.

The words of each source are summed, the targets are filled by weight, and each document is taken
floor(rate) times, plus once more with the probability of the remaining fraction. That draw comes
from a hash of the document, so that a rerun mixes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved, whole


def word_count(text: str) -> Column:
    return F.regexp_count(whole(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cycled_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return docs.select(source).distinct().select(
        source, F.get(F.array(*map(F.lit, weights)), rank % len(weights)).cast("double").alias("weight"))


def source_targets(docs: DataFrame, weights: DataFrame, share: float, most: float,
                   source: str = "source", size: str = "size") -> DataFrame:
    """One row per source with its ``__size`` (the sum of column ``size``) and ``__target``.

    The budget is ``share`` of all sizes, dealt out by weight; no target exceeds ``most`` times its
    source's size, and what is above goes to the others by weight until none is above. Sources fill
    in order of size per weight, so the final level is the highest one that any of them sees.
    """
    sizes = docs.groupBy(F.col(source).alias("__source")).agg(F.sum(size).alias("__size"))
    known = weights.select(F.col(source).alias("__of"), F.col("weight").alias("__weight"))
    rows = saved(sizes, "source_sizes").join(known, F.col("__source").eqNullSafe(F.col("__of")), "left").drop("__of")

    # One row per source: these windows without partitions see no documents.
    rows = rows.withColumn("__fills", (F.col("__size") > 0) & F.coalesce(F.col("__weight") > 0, F.lit(False)))
    cap, weight = F.col("__size") * F.lit(float(most)), F.col("__weight")
    budget = F.sum("__size").over(Window.partitionBy()) * F.lit(float(share))
    rows = rows.withColumn("__budget", budget)
    order = Window.partitionBy("__fills").orderBy(F.try_divide(cap, weight), F.col("__source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("__level", F.try_divide(
        F.col("__budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.sum(weight).over(after)))
    level = F.max("__level").over(Window.partitionBy("__fills"))
    return rows.withColumn("__target", F.when(F.col("__fills"), F.least(cap, weight * level)).otherwise(F.lit(0.0))).select(
        "__source", "__size", "__target")


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0,
             doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """All rows of ``docs`` with ``source_size``, ``target`` and ``copies``, the times each is taken.

    ``docs`` has the documents' sizes in column ``size``. ``weights`` has one row per source with its
    ``weight``; a source without a positive weight is not taken. Null is a source like any other.
    Documents of size 0 are taken at the rate of their source. Rows with the same id draw alike.
    """
    targets = lookup(source_targets(docs, weights, share, most, source, size), "targets")
    joined = docs.join(targets, F.col(source).eqNullSafe(F.col("__source")), "left")
    rate = F.coalesce(F.try_divide(F.col("__target"), F.col("__size")), F.lit(0.0))
    grain = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(size)), F.lit(grain)) / F.lit(float(grain))
    return joined.withColumns({
        "source_size": F.col("__size"),
        "target": F.col("__target"),
        "copies": (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("long"),
    }).drop("__source", "__size", "__target")


def mix_sources(docs: DataFrame, weights: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` takes it by its number of words."""
    planned = plan_mix(docs.withColumn("__words", word_count(text)), weights, size="__words", **options)
    times = planned.where("copies > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return times.select(docs.columns)
