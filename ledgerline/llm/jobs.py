"""Corpus jobs: each applies one operator to its whole table in ``source_dir`` and returns a digest per row."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format, decontamination, exact_dedup, html_extraction, language_id, line_dedup, mixing, ngram_join, phrases,
    sharding, url_filter, vector_codes, vector_search, vectors as vectors_of,
)
from ledgerline.llm.common import lookup, saved, whole

#: Mixing weights, in turn over the sources by name.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SHARDS = 40
#: Embeddings are compared in steps of 1/256.
VECTOR_SCALE = 256
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's words and target."""
    docs = saved(_table(spark, source_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    planned = mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and dropped per document, and the hash of the text that stays."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of equal row counts."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text").select(
        "doc_id", (F.octet_length(whole("text")) + 16).cast("long").alias("size"),
        F.crc32(F.encode(whole("text"), "UTF-8")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS, text="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts."""
    return exact_dedup.find_exact_copies(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document. A fifth of the documents is held out from learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    docs = _table(spark, source_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its group of near duplicates and its number of links."""
    return ngram_join.join_similar(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (``conv_id, turn, role, text``) and reads turns and loss back from the output."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(formatted, loss, strict=True):
            turns = chat_format.read_turns(text)
            learnt = "".join(chat_format.unescape(text[span["start"]:span["end"]]) for span in spans)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            out.append((len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    written = chat_format.format_conversations(chat_format.as_replies(conversations))
    return written.withColumn("read", read("formatted", "loss")).select(F.col("tree_id").alias("conv_id"), "read.*")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best collocations of each language, with the counts behind their score."""
    return phrases.find_collocations(_table(spark, source_dir, "documents").select("text", "lang"))


def vector_code_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding with its error, the error of all with the same label, and a digest of the codebooks."""
    vectors = _table(spark, source_dir, "embeddings").select(
        "vec_id", "label", vectors_of.whole_numbers("embedding", VECTOR_SCALE).alias("vector")).where("vector is not null")
    coded, books = vector_codes.encode_vectors(vectors)
    labels = lookup(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", vectors_of.whole_numbers("embedding", VECTOR_SCALE).alias("vector"))
    return vector_search.top_products(vectors, "vec_id % 50 = 0").select("query_id", "rank", "vec_id", "score")
