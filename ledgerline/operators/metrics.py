"""Load-quality metrics over the history of nightly load counts.

The history holds one row per batch, source and staged table; an entry recorded twice counts
once. Per-batch figures are conditional sums in one grouped aggregation; trend windows see one
row per batch, a count that grows with days, not with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import ntz_literal
from ledgerline.schemas import CRM_OBJECTS, WAREHOUSE_EXTRACTS

ITEMS = ("redshift", "commission_items")
REFERRALS = ("redshift", "referral_payments")
ADJUSTMENTS = ("redshift", "adjustment_items")
EXTRACT_NAMES = [*WAREHOUSE_EXTRACTS, *CRM_OBJECTS]


def entries(history: DataFrame) -> DataFrame:
    """One row per (batch_id, source, table_name): rows recorded twice are copies."""
    return history.dropDuplicates(["batch_id", "source", "table_name"])


def rate(inserted: Column, queried: Column) -> Column:
    """100 × inserted / queried as a double; 0 when nothing was queried."""
    return F.when(queried > 0, inserted.cast("double") * F.lit(100.0) / queried.cast("double")).otherwise(F.lit(0.0))


def load_success_rate(history: DataFrame) -> DataFrame:
    e = entries(history)
    return e.select("batch_id", "source", "table_name", "rows_queried", "rows_inserted",
                    rate(F.col("rows_inserted"), F.col("rows_queried")).alias("success_rate"))


def load_rollup(history: DataFrame) -> DataFrame:
    """Per batch: table rows, source subtotals and a batch total; rates are ratios of sums."""
    e = entries(history)
    rolled = e.rollup("batch_id", "source", "table_name").agg(
        F.sum("rows_queried").cast("bigint").alias("rows_queried"),
        F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
        F.grouping_id().alias("_level"),
    ).where(F.col("_level") < 7)
    level = F.when(F.col("_level") == 0, F.lit("table")).when(F.col("_level") == 1, F.lit("source")).otherwise(F.lit("total"))
    return rolled.select("batch_id", level.alias("level"), "source", "table_name", "rows_queried", "rows_inserted",
                         rate(F.col("rows_inserted"), F.col("rows_queried")).alias("success_rate"))


def _count_of(pair: tuple[str, str], column: str) -> Column:
    hit = (F.col("source") == F.lit(pair[0])) & (F.col("table_name") == F.lit(pair[1]))
    return F.coalesce(F.sum(F.when(hit, F.col(column))), F.lit(0)).cast("bigint")


def batch_figures(history: DataFrame) -> DataFrame:
    """Per batch: totals, item volume, quality score, referral and adjustment ratios."""
    e = entries(history)
    per_batch = e.groupBy("batch_id").agg(
        F.max("recorded_at").alias("recorded_at"),
        F.sum("rows_queried").cast("bigint").alias("total_queried"),
        F.sum("rows_inserted").cast("bigint").alias("total_inserted"),
        _count_of(ITEMS, "rows_queried").alias("current_volume"),
        _count_of(ITEMS, "rows_inserted").alias("_items_inserted"),
        _count_of(REFERRALS, "rows_queried").alias("_referrals"),
        _count_of(ADJUSTMENTS, "rows_queried").alias("_adjustments"),
    )
    items = F.col("current_volume")
    return per_batch.select(
        "batch_id", "recorded_at", "total_queried", "total_inserted",
        rate(F.col("total_inserted"), F.col("total_queried")).alias("success_rate"),
        "current_volume",
        rate(F.col("_items_inserted"), items).alias("quality_score"),
        rate(F.col("_referrals"), items).alias("referral_ratio"),
        rate(F.col("_adjustments"), items).alias("adjustment_ratio"),
    )


def health_band(score: Column) -> Column:
    """Excellent from 99, Good from 95, otherwise Needs Attention (on the unrounded score)."""
    return (F.when(score >= F.lit(99.0), F.lit("Excellent")).when(score >= F.lit(95.0), F.lit("Good"))
            .otherwise(F.lit("Needs Attention")))


def commission_kpis(history: DataFrame) -> DataFrame:
    return batch_figures(history).select("batch_id", "current_volume", "quality_score", "referral_ratio",
                                         "adjustment_ratio")


def health_status(history: DataFrame) -> DataFrame:
    return batch_figures(history).select("batch_id", "quality_score", health_band(F.col("quality_score")).alias("health_status"))


def volume_trend(history: DataFrame) -> DataFrame:
    """Per batch: mean item volume of all earlier batches, percent change and direction."""
    return _with_trend(batch_figures(history).select("batch_id", "current_volume"))


def _with_trend(figures: DataFrame) -> DataFrame:
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    a = F.col("average_volume")
    return figures.withColumn("average_volume", F.avg("current_volume").over(earlier)).withColumns({
        "volume_change_pct": F.when(a != 0, (F.col("current_volume") - a) * F.lit(100.0) / a),
        "volume_trend": F.when(a.isNotNull(), F.when(F.col("current_volume") > a, F.lit("increasing"))
                               .otherwise(F.lit("decreasing"))),
    })


def batch_report(history: DataFrame) -> DataFrame:
    """Every batch of the history with its totals, ratios, volume trend and health band."""
    return _with_trend(batch_figures(history)).withColumn("health_status", health_band(F.col("quality_score")))


def latest_batch_metrics(history: DataFrame) -> DataFrame:
    """The entries of the batch whose id sorts last; nothing for an empty history."""
    e = entries(history)
    latest = e.agg(F.max("batch_id").alias("batch_id")).where(F.col("batch_id").isNotNull())
    return e.join(latest, "batch_id", "left_semi").select(
        "batch_id", "recorded_at", "source", "table_name", "rows_queried", "rows_inserted")


def metrics_email_report(history: DataFrame) -> DataFrame:
    """Summary figures, KPIs and health band of the latest batch."""
    figures = batch_figures(latest_batch_metrics(history))
    return figures.select(
        "batch_id", "recorded_at", "total_queried", "total_inserted", "success_rate", "current_volume",
        "quality_score", "referral_ratio", "adjustment_ratio", health_band(F.col("quality_score")).alias("health_status"))


def missed_batches(history: DataFrame) -> DataFrame:
    """Days with no batch, and batches whose entries lack some of the nine staged tables."""
    e = entries(history).withColumn("day", F.to_date(F.substring("batch_id", 1, 8), "yyyyMMdd"))
    per_batch = e.groupBy("batch_id", "day").agg(
        F.count_distinct(F.when(F.col("table_name").isin(EXTRACT_NAMES), F.col("table_name"))).alias("_covered"))
    incomplete = per_batch.where(F.col("_covered") < len(EXTRACT_NAMES)).select(
        "day", "batch_id", (F.lit(len(EXTRACT_NAMES)) - F.col("_covered")).cast("int").alias("missing_tables"))
    span = per_batch.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    empty = days.join(per_batch.select("day").distinct(), "day", "left_anti").select(
        "day", F.lit(None).cast("string").alias("batch_id"), F.lit(len(EXTRACT_NAMES)).cast("int").alias("missing_tables"))
    return empty.unionByName(incomplete)


def append_batch(history: DataFrame, counts: DataFrame, batch_id: str, recorded_at) -> DataFrame:
    """The history with this batch's counts replacing any earlier entries of the same batch."""
    kept = history.where(F.col("batch_id") != F.lit(batch_id))
    new = counts.select(F.lit(batch_id).alias("batch_id"), ntz_literal(recorded_at).alias("recorded_at"),
                        "source", "table_name", "rows_queried", "rows_inserted")
    return kept.unionByName(new)


# DuckDB statements of the metrics jobs over ``etl_metrics``; used by the tests.
_ENTRIES_SQL = """entries AS (SELECT batch_id, source, table_name, any_value(recorded_at) AS recorded_at,
  any_value(rows_queried) AS rows_queried, any_value(rows_inserted) AS rows_inserted
  FROM etl_metrics GROUP BY batch_id, source, table_name)"""


def _rate_sql(ins: str, q: str) -> str:
    return f"CASE WHEN {q} > 0 THEN {ins}::DOUBLE * 100.0 / {q}::DOUBLE ELSE 0.0 END"


LOAD_SUCCESS_RATE_SQL = f"""WITH {_ENTRIES_SQL}
SELECT batch_id, source, table_name, rows_queried, rows_inserted,
  {_rate_sql('rows_inserted', 'rows_queried')} AS success_rate FROM entries"""

LOAD_ROLLUP_SQL = f"""WITH {_ENTRIES_SQL}, r AS (
  SELECT batch_id, source, table_name, SUM(rows_queried)::BIGINT AS q, SUM(rows_inserted)::BIGINT AS i,
    GROUPING(source, table_name) AS g
  FROM entries GROUP BY GROUPING SETS ((batch_id, source, table_name), (batch_id, source), (batch_id)))
SELECT batch_id, CASE g WHEN 0 THEN 'table' WHEN 1 THEN 'source' ELSE 'total' END AS level, source, table_name,
  q AS rows_queried, i AS rows_inserted, {_rate_sql('i', 'q')} AS success_rate FROM r"""

_FIGURES_SQL = f"""{_ENTRIES_SQL}, f AS (
  SELECT batch_id, MAX(recorded_at) AS recorded_at, SUM(rows_queried)::BIGINT AS total_queried,
    SUM(rows_inserted)::BIGINT AS total_inserted,
    COALESCE(SUM(CASE WHEN source = 'redshift' AND table_name = 'commission_items' THEN rows_queried END), 0)::BIGINT AS v,
    COALESCE(SUM(CASE WHEN source = 'redshift' AND table_name = 'commission_items' THEN rows_inserted END), 0)::BIGINT AS vi,
    COALESCE(SUM(CASE WHEN source = 'redshift' AND table_name = 'referral_payments' THEN rows_queried END), 0)::BIGINT AS rq,
    COALESCE(SUM(CASE WHEN source = 'redshift' AND table_name = 'adjustment_items' THEN rows_queried END), 0)::BIGINT AS aq
  FROM entries GROUP BY batch_id)"""

COMMISSION_KPIS_SQL = f"""WITH {_FIGURES_SQL}
SELECT batch_id, v AS current_volume, {_rate_sql('vi', 'v')} AS quality_score, {_rate_sql('rq', 'v')} AS referral_ratio,
  {_rate_sql('aq', 'v')} AS adjustment_ratio FROM f"""

_BAND_SQL = "CASE WHEN s >= 99 THEN 'Excellent' WHEN s >= 95 THEN 'Good' ELSE 'Needs Attention' END"

HEALTH_STATUS_SQL = f"""WITH {_FIGURES_SQL}, s AS (SELECT batch_id, {_rate_sql('vi', 'v')} AS s FROM f)
SELECT batch_id, s AS quality_score, {_BAND_SQL} AS health_status FROM s"""

VOLUME_TREND_SQL = f"""WITH {_FIGURES_SQL}, w AS (
  SELECT batch_id, v, AVG(v) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a FROM f)
SELECT batch_id, v AS current_volume, a AS average_volume,
  CASE WHEN a <> 0 THEN (v - a) * 100.0 / a END AS volume_change_pct,
  CASE WHEN a IS NULL THEN NULL WHEN v > a THEN 'increasing' ELSE 'decreasing' END AS volume_trend FROM w"""

LATEST_BATCH_METRICS_SQL = f"""WITH {_ENTRIES_SQL}
SELECT batch_id, recorded_at, source, table_name, rows_queried, rows_inserted FROM entries
WHERE batch_id = (SELECT MAX(batch_id) FROM entries)"""

METRICS_EMAIL_REPORT_SQL = f"""WITH {_FIGURES_SQL}, s AS (SELECT *, {_rate_sql('vi', 'v')} AS s FROM f
  WHERE batch_id = (SELECT MAX(batch_id) FROM f))
SELECT batch_id, recorded_at, total_queried, total_inserted, {_rate_sql('total_inserted', 'total_queried')} AS success_rate,
  v AS current_volume, s AS quality_score, {_rate_sql('rq', 'v')} AS referral_ratio, {_rate_sql('aq', 'v')} AS adjustment_ratio,
  {_BAND_SQL} AS health_status FROM s"""

MISSED_BATCHES_SQL = f"""WITH {_ENTRIES_SQL}, b AS (
  SELECT batch_id, strptime(substr(batch_id, 1, 8), '%Y%m%d')::DATE AS day,
    COUNT(DISTINCT CASE WHEN table_name IN ('commission_items', 'referral_payments', 'adjustment_items', 'agency',
      'agency_company_identifier', 'commission_account', 'company', 'strategist', 'supplier') THEN table_name END) AS c
  FROM entries GROUP BY batch_id),
days AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM b)
SELECT day, NULL::VARCHAR AS batch_id, 9 AS missing_tables FROM days WHERE day NOT IN (SELECT day FROM b)
UNION ALL SELECT day, batch_id, (9 - c)::INT FROM b WHERE c < 9"""
