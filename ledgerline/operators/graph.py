"""Clusters of CRM companies and agencies connected through agency-company links.

In each round every node takes the smallest label among its own and its neighbours', and then the
label which that one has itself (pointer jumping), so labels travel ever longer ways. The minimum is
combined before the shuffle, and the joins read written tables on both sides, so Spark can split the
partition of a node with very many neighbours. Every round's labels are written below the shared
folder, which keeps each plan short and makes a lost executor cost one round at most; the round that
changes no label ends the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

SEP = "\u0000"


def _node(value: str, kind: str) -> F.Column:
    # Text order of the key is the text order of the value; the kind only separates equal values.
    return F.concat(F.col(value), F.lit(SEP + kind))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list (``src``, ``dst``) with the smallest node of its
    component. Returns ``node``, ``label``; the nodes may have any type that can be ordered."""
    spark = edges.sparkSession
    work = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    known = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = written(known.unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges")
    start = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labels = written(start.select("node", F.least("node", "label").alias("label"), F.lit(True).alias("changed")), "r0")
    round_no = 0
    while labels.where("changed").limit(1).count():
        round_no += 1
        told = both.join(labels.select(F.col("node").alias("dst"), "label"), "dst").groupBy(
            F.col("src").alias("node")).agg(F.min("label").alias("heard"))
        lower = labels.join(told, "node").select("node", "label", F.least("label", "heard").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("label").alias("further"))
        labels = written(lower.join(jump, "lower").select(
            "node", "further", (F.col("further") != F.col("label")).alias("changed")).withColumnRenamed(
            "further", "label"), f"r{round_no}")
    return labels.select("node", "label")


def company_agency_clusters(links: DataFrame) -> DataFrame:
    """One row per company or agency node with its cluster (smallest node value), size and companies."""
    ok = links.where(F.col("Company__c").isNotNull() & F.col("Agency__c").isNotNull())
    edges = ok.select(_node("Company__c", "company").alias("src"), _node("Agency__c", "agency").alias("dst"))
    labels = connected_components(edges)
    parts = labels.select(
        F.substring_index("node", SEP, 1).alias("node_id"), F.substring_index("node", SEP, -1).alias("node_type"),
        F.substring_index("label", SEP, 1).alias("cluster_id"), "label",
    )
    sizes = parts.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_if(F.col("node_type") == F.lit("company")).alias("companies"))
    return parts.join(sizes, "label").select("node_id", "node_type", "cluster_id", "cluster_size", "companies")
