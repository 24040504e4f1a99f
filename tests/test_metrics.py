"""Metrics over small made-up histories: zero, tie, band and no-history cases."""

import datetime as dt

from ledgerline.operators import metrics

DDL = "batch_id string, recorded_at timestamp_ntz, source string, table_name string, rows_queried bigint, rows_inserted bigint"
T0 = dt.datetime(2026, 1, 1, 5)


def _history(spark, rows):
    return spark.createDataFrame([(b, T0, s, t, q, i) for b, s, t, q, i in rows], DDL)


def test_nothing_queried_gives_zero(spark):
    h = _history(spark, [("20260101050000", "redshift", "commission_items", 0, 0),
                         ("20260101050000", "redshift", "commission_items", 0, 0)])
    rates = metrics.load_success_rate(h).collect()
    assert len(rates) == 1 and rates[0]["success_rate"] == 0.0
    k = metrics.commission_kpis(h).collect()[0]
    assert (k["current_volume"], k["quality_score"], k["referral_ratio"]) == (0, 0.0, 0.0)


def test_bands(spark):
    rows = []
    for n, (q, i) in enumerate([(100, 99), (10000, 9899), (100, 95), (10000, 9499)]):
        rows.append((f"2026010{n + 1}050000", "redshift", "commission_items", q, i))
    got = {r["batch_id"]: r["health_status"] for r in metrics.health_status(_history(spark, rows)).collect()}
    assert list(dict(sorted(got.items())).values()) == ["Excellent", "Good", "Good", "Needs Attention"]


def test_volume_trend_edges(spark):
    rows = [("20260101050000", "redshift", "commission_items", 0, 0),
            ("20260102050000", "redshift", "commission_items", 10, 10),
            ("20260103050000", "redshift", "commission_items", 5, 5),
            ("20260104050000", "redshift", "commission_items", 5, 5)]
    got = {r["batch_id"]: r for r in metrics.volume_trend(_history(spark, rows)).collect()}
    first = got["20260101050000"]
    assert first["average_volume"] is None and first["volume_change_pct"] is None and first["volume_trend"] is None
    assert got["20260102050000"]["volume_change_pct"] is None  # mean of 0
    assert got["20260104050000"]["average_volume"] == 5.0 and got["20260104050000"]["volume_trend"] == "decreasing"


def test_rollup_rates_are_ratios_of_sums(spark):
    rows = [("20260101050000", "redshift", "commission_items", 100, 50),
            ("20260101050000", "redshift", "referral_payments", 300, 300),
            ("20260101050000", "salesforce", "agency", 0, 0)]
    got = {(r["level"], r["source"], r["table_name"]): r["success_rate"] for r in metrics.load_rollup(_history(spark, rows)).collect()}
    assert got[("source", "redshift", None)] == 87.5
    assert got[("total", None, None)] == 87.5
    assert got[("source", "salesforce", None)] == 0.0


def test_empty_history(spark):
    h = spark.createDataFrame([], DDL)
    assert metrics.latest_batch_metrics(h).count() == 0
    assert metrics.metrics_email_report(h).count() == 0
    assert metrics.missed_batches(h).count() == 0


def test_append_replaces_same_batch(spark):
    h = _history(spark, [("20260101050000", "redshift", "commission_items", 1, 1),
                         ("20260102050000", "redshift", "commission_items", 2, 2)])
    counts = spark.createDataFrame([("redshift", "commission_items", 7, 6)],
                                   "source string, table_name string, rows_queried bigint, rows_inserted bigint")
    once = metrics.append_batch(h, counts, "20260102050000", T0)
    twice = metrics.append_batch(once, counts, "20260102050000", T0)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r["batch_id"], r["rows_queried"]) for r in twice.collect()) == [("20260101050000", 1), ("20260102050000", 7)]
