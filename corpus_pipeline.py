"""Prepares a corpus for training: each stage works on what the one before it kept.

Documents in no known language go, one document of each group of near duplicates stays, documents that
hold benchmark questions go, the sources are mixed to their weights, and the mix is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, mixing, ngram_join, sharding
from ledgerline.llm.common import lookup, saved
from ledgerline.llm.jobs import SHARDS, SOURCE_WEIGHTS

#: Below this score hardly an n-gram of a text is known in any language.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the languages that the labelled documents teach."""
    found = language_id.identify_language(
        docs.withColumn("__row", F.struct(*docs.columns)), language_id.learn_profiles(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("__row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which no two are near duplicates. Each one left out is a near duplicate of one that stays."""
    return ngram_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark. Texts are told apart by their hashes, whatever their ids."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.withColumn("__text", F.xxhash64("text"))
    leaks = decontamination.find_leaks(rows, benchmark, doc_id="__text").select("__text").distinct()
    return rows.join(lookup(leaks, "leaks"), "__text", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and sampled so that the sources reach their weights."""
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document of the mix with its shard and slot."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("keep_one_of_similar", keep_one_of_similar),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_by_source", mix_by_source),
    ("deal_to_shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
