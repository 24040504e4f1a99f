"""Clusters against a brute-force union-find; approximate queries against exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import graph


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for x in list(parent):
        comp[find(x)].append(x)
    return {x: min(members) for members in comp.values() for x in members}


def test_long_chain_converges(spark):
    # A path of 40 nodes in shuffled order: labels must travel the whole chain.
    order = [(i * 17) % 40 for i in range(40)]
    edges = [(f"n{order[i]:02d}", f"n{order[i + 1]:02d}") for i in range(39)] + [("z1", "z2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["label"] for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_clusters_match_union_find(spark, sf01):
    out = jobs.company_agency_clusters(spark, sf01)
    links = jobs._accepted_crm(*jobs._ctx(spark, sf01))["agency_company_identifier"].where(
        F.col("Company__c").isNotNull() & F.col("Agency__c").isNotNull()).collect()
    edges = [(("c", r["Company__c"]), ("a", r["Agency__c"])) for r in links]
    want = _union_find([((a[1], a[0]), (b[1], b[0])) for a, b in edges])
    rows = out.collect()
    assert len(rows) == len(want)
    for r in rows:
        key = (r["node_id"], "c" if r["node_type"] == "company" else "a")
        assert r["cluster_id"] == want[key][0]
    sizes = defaultdict(int)
    for k, v in want.items():
        sizes[v] += 1
    assert all(r["cluster_size"] == sizes[want[(r["node_id"], r["node_type"][0])]] for r in rows)


def test_distinct_accounts_within_five_percent(spark, sf01):
    approx = {r["run_ym"]: r for r in jobs.distinct_accounts_per_run_approx(spark, sf01).collect()}
    item = spark.read.parquet(f"{sf01}/wh_commission_item.parquet")
    run = spark.read.parquet(f"{sf01}/wh_run.parquet")
    exact = item.join(run, "run_key").groupBy("run_ym").agg(F.count_distinct("account_key").alias("d"),
                                                            F.count(F.lit(1)).alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r["run_ym"]]
        assert a["item_rows"] == r["n"]
        assert abs(a["distinct_accounts"] - r["d"]) <= 0.05 * r["d"]


def test_quantile_ranks_within_one_percent(spark, sf01):
    got = {r["account_supplier_id"]: r for r in jobs.net_billed_quantiles_approx(spark, sf01).collect()}
    clean = jobs.clean_money(spark, sf01).select("commission_item_id", "commission_item_net_billed")
    item = spark.read.parquet(f"{sf01}/wh_commission_item.parquet").select("account_key", "commission_item_net_billed")
    from ledgerline.functions.cleaning import clean_money_col
    acct = spark.read.parquet(f"{sf01}/wh_account.parquet").select("account_key", "account_supplier_id")
    values = defaultdict(list)
    for r in item.join(acct, "account_key").select("account_supplier_id", clean_money_col(F.col("commission_item_net_billed")).cast("double").alias("v")).collect():
        if r["v"] is not None:
            values[r["account_supplier_id"]].append(r["v"])
    assert clean.count() > 0
    for key, row in got.items():
        vals = sorted(values.get(key, []))
        n = len(vals)
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            if n == 0:
                assert row[col] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
