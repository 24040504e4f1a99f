"""Job entry points: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds one Parquet dataset per landed table. Run parameters (as_of, grace days,
batch id, load time, external-id prefix) come from the session configuration, see
``ledgerline.params.params_from_conf``. Jobs that write (staging, history, streams) return what they
wrote, read back; the others return lazy DataFrames. With the setting ``state_root`` they write
there, the next call continues from it, and reports read the staging tables that the nightly job
published there; otherwise each call writes below a fresh folder of the
cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import ntz_literal
from ledgerline.operators import cleaning, crm as crm_reports, extracts, graph, metrics, quality, reports, staging, statements
from ledgerline.params import RunParams, params_from_conf
from ledgerline.plans import backfill, history, nightly
from ledgerline.plans.extract_queries import EXTRACT_QUERIES, added_crm_queries, added_queries
from ledgerline.schemas import CRM_OBJECTS, staging_table_name
from ledgerline.session import new_run_dir, setting, state_dir
from ledgerline.sources import crm
from ledgerline.sources.staging_store import StagingStore
from ledgerline.sources.warehouse import Tables, stream_path
from ledgerline.streaming import crm_ingest, items_stream


def _ctx(spark: SparkSession, source_dir: str) -> tuple[Tables, RunParams]:
    return Tables(spark, source_dir), params_from_conf(spark)


def _pages(spark, source_dir) -> DataFrame:
    return Tables(spark, source_dir)["crm_pages"]


def _staged_input(tables: Tables, params: RunParams, extract: str) -> staging.StagingInput:
    return staging.input_of_runs(tables, extracts.active_runs(tables["wh_run"], params), extract)


def _staging_tables(tables: Tables, params: RunParams, inputs: list[staging.StagingInput]) -> dict[str, DataFrame]:
    """The staging tables by extract: as the nightly job published them below the state root, else built anew."""
    spark = tables.spark
    root = state_dir(spark, "nightly") if setting(spark, "state_root") else None
    published = StagingStore(spark, root).current() if root else {}
    return {i.extract: nightly.published_table(spark, root, i, params) if i.table_name in published
            else staging.accepted_rows(i, params) for i in inputs}


def _staged(tables: Tables, params: RunParams, extract: str) -> DataFrame:
    return _staging_tables(tables, params, [_staged_input(tables, params, extract)])[extract]


def _staged_items(tables: Tables, params: RunParams) -> DataFrame:
    return _staged(tables, params, "commission_items")


def _accepted_crm(tables: Tables, params: RunParams, *objects: str) -> dict[str, DataFrame]:
    """The staged CRM tables of the objects, or of all. Those that are not published are parsed in one pass."""
    spark, pages = tables.spark, tables["crm_pages"]
    published = StagingStore(spark, state_dir(spark, "nightly")).current() if setting(spark, "state_root") else {}
    wanted = list(objects or CRM_OBJECTS)
    missing = [obj for obj in wanted if staging_table_name("salesforce", obj) not in published]
    inputs = [inp for obj in wanted if obj not in missing for inp in staging.crm_inputs(pages, [obj])]
    return _staging_tables(tables, params, inputs + (staging.crm_inputs(pages, missing) if missing else []))


# -- extracts --------------------------------------------------------------------------------
def active_runs(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return extracts.active_runs(t["wh_run"], p)


def commission_items_extract(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return extracts.commission_items_extract(t, p)


def referral_payments_extract(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return extracts.referral_payments_extract(t, p)


def adjustment_items_extract(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return extracts.adjustment_items_extract(t, p)


def named_extracts(spark, source_dir):
    """Runs the configured extract queries and reports each named result with its row count."""
    t, p = _ctx(spark, source_dir)
    results = extracts.named_extracts(spark, EXTRACT_QUERIES | added_queries(spark), t, extracts.query_args(t, p))
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract_name"), "rows")
              for name, df in results.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def referral_rep_mismatch(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.referral_rep_mismatch(extracts.referral_payments_extract(t, p))


# -- cleaning --------------------------------------------------------------------------------
def clean_money(spark, source_dir):
    return cleaning.clean_money(Tables(spark, source_dir)["wh_commission_item"])


def clean_rates(spark, source_dir):
    return cleaning.clean_rates(Tables(spark, source_dir)["wh_commission_item"])


def clean_numeric_text(spark, source_dir):
    return cleaning.clean_numeric_text(Tables(spark, source_dir)["wh_commission_adjustment"])


def clean_timestamps(spark, source_dir):
    t = Tables(spark, source_dir)
    return cleaning.clean_timestamps(t["wh_commission_item"], t["wh_commission_adjustment"])


def clean_iso_text(spark, source_dir):
    return cleaning.clean_iso_text(_pages(spark, source_dir))


def clean_table(spark, source_dir):
    return cleaning.clean_table(Tables(spark, source_dir)["wh_commission_item"])


def archived_number_cleaning(spark, source_dir):
    return cleaning.archived_number_cleaning(Tables(spark, source_dir)["wh_commission_item"])


def capped_value_counts(spark, source_dir):
    return cleaning.capped_value_counts(Tables(spark, source_dir)["wh_commission_item"])


def out_of_range_profile(spark, source_dir):
    return cleaning.out_of_range_profile(Tables(spark, source_dir)["wh_commission_item"])


def transform_summary(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return cleaning.transform_summary(extracts.warehouse_extracts(t, p))


# -- CRM ---------------------------------------------------------------------------------------
def crm_page_records(spark, source_dir):
    return crm.page_records(_pages(spark, source_dir))


def _live(obj):
    def job(spark, source_dir):
        return crm.live_records(_pages(spark, source_dir), obj)
    job.__name__ = f"crm_{obj}"
    job.__doc__ = f"Live CRM {obj} records as the staging query selects them."
    return job


crm_agency = _live("agency")
crm_agency_company = _live("agency_company_identifier")
crm_commission_account = _live("commission_account")
crm_company = _live("company")
crm_strategist = _live("strategist")
crm_supplier = _live("supplier")


def crm_flatten_relations(spark, source_dir):
    return crm.flatten_relations(_pages(spark, source_dir))


def crm_duplicate_records(spark, source_dir):
    return crm_reports.crm_duplicate_records(_pages(spark, source_dir))


def crm_record_counts(spark, source_dir):
    return crm_reports.crm_record_counts(_pages(spark, source_dir))


def crm_page_integrity(spark, source_dir):
    return crm_reports.crm_page_integrity(_pages(spark, source_dir))


def crm_field_coverage(spark, source_dir):
    return crm.field_coverage(_pages(spark, source_dir))


def crm_dangling_references(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return crm_reports.crm_dangling_references(_accepted_crm(t, p), t["crm_pages"])


def company_agency_clusters(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return graph.company_agency_clusters(_accepted_crm(t, p, "agency_company_identifier")["agency_company_identifier"])


# -- quality -----------------------------------------------------------------------------------
def orphan_fact_report(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return quality.orphan_fact_report(t, p)


def agency_fanout_items(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return quality.agency_fanout_items(t, p)


def late_item_changes(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return quality.late_item_changes(t, p)


def duplicate_item_ids(spark, source_dir):
    return quality.duplicate_item_ids(Tables(spark, source_dir)["wh_commission_item"])


# -- staging -----------------------------------------------------------------------------------
def staging_rejects(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return staging.staging_rejects(staging.staging_inputs(t, p))


def load_counts(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return staging.load_counts(staging.staging_inputs(t, p))


def _stage_one(spark, source_dir, extract):
    t, p = _ctx(spark, source_dir)
    inp = _staged_input(t, p, extract)
    root = new_run_dir(spark, f"stg_{extract}")
    nightly.run_refresh(spark, t, root, p, [inp], record_metrics=False)
    return nightly.published_table(spark, root, inp, p)


def staged_commission_items(spark, source_dir):
    return _stage_one(spark, source_dir, "commission_items")


def staged_referral_payments(spark, source_dir):
    return _stage_one(spark, source_dir, "referral_payments")


def staged_adjustment_items(spark, source_dir):
    return _stage_one(spark, source_dir, "adjustment_items")


def staging_full_refresh(spark, source_dir):
    """Refreshes all nine staging tables and reports each table's rows and batches."""
    t, p = _ctx(spark, source_dir)
    root = state_dir(spark, "staging")
    inputs = staging.staging_inputs(t, p)
    nightly.run_refresh(spark, t, root, p, inputs, record_metrics=False)
    frames = [nightly.published_table(spark, root, i, p).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("etl_batch_id").alias("batch_count"))
        .select(F.lit(i.table_name).alias("table_name"), "row_count", "batch_count") for i in inputs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def multi_table_load(spark, source_dir):
    """Loads each of the nine tables on its own; a failed table reports 0 and the rest go on."""
    t, p = _ctx(spark, source_dir)
    root = state_dir(spark, "multi_table_load")
    store = StagingStore(spark, root)
    rows = nightly.load_each(store, staging.staging_inputs(t, p), p)
    return spark.createDataFrame(rows, "source STRING, extract_name STRING, table_name STRING, rows_inserted BIGINT")


def metrics_history_append(spark, source_dir):
    """Appends this batch's load counts to a copy of the metrics history and returns the history."""
    t, p = _ctx(spark, source_dir)
    store = StagingStore(spark, state_dir(spark, "metrics"))
    counts = staging.load_counts(staging.staging_inputs(t, p))
    store.write_batch_metrics(metrics.append_batch(store.metrics().limit(0), counts, p.batch_id, p.load_time))
    return store.history(t["etl_metrics"])


# -- whole jobs ----------------------------------------------------------------------------------
def nightly_refresh(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return nightly.nightly_refresh(spark, t, state_dir(spark, "nightly"), p)


def nightly_series_report(spark, source_dir):
    """Runs three nights in a row against one store and reports every batch of the metrics history."""
    t, p = _ctx(spark, source_dir)
    return metrics.batch_report(nightly.refresh_nights(spark, t, state_dir(spark, "nightly"), p, nights=3))


def configured_extract_refresh(spark, source_dir):
    """The nightly job with the extract ``lost_items`` added; returns the staging table of that extract."""
    t, p = _ctx(spark, source_dir)
    root, name = state_dir(spark, "nightly"), "lost_items"
    nightly.nightly_refresh(spark, t, root, p, more=(name,))
    added, = nightly.added_inputs(spark, t, p, {name: added_queries(spark, (name,))[name]})
    return nightly.published_table(spark, root, added, p)


def configured_object_refresh(spark, source_dir):
    """The nightly job with the CRM query ``account_contacts`` added; returns the staging table of that query."""
    t, p = _ctx(spark, source_dir)
    root, name = state_dir(spark, "nightly"), "account_contacts"
    nightly.nightly_refresh(spark, t, root, p, more_crm=(name,))
    added, = nightly.added_crm_inputs(t, {name: added_crm_queries(spark, (name,))[name]})
    return nightly.published_table(spark, root, added, p)


def history_backfill(spark, source_dir):
    """Stages the extracts of every run, closed ones included, and reports what each run received."""
    t, p = _ctx(spark, source_dir)
    return backfill.backfill(spark, t, state_dir(spark, "backfill"), p)


def warehouse_refresh(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return nightly.warehouse_refresh(spark, t, state_dir(spark, "warehouse"), p)


def crm_refresh(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return nightly.crm_refresh(spark, t, state_dir(spark, "crm"), p)


def _month_before(day: dt.date) -> dt.date:
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, d)
        except ValueError:
            continue
    raise ValueError(day)


def commission_item_history_merge(spark, source_dir):
    """Merges two nights (a month apart) of staged items into a persistent item history."""
    t, p = _ctx(spark, source_dir)
    table = None
    nights = []
    for as_of in (_month_before(p.as_of), p.as_of):
        load_time = dt.datetime(as_of.year, as_of.month, as_of.day, p.load_time.hour, p.load_time.minute,
                                p.load_time.second)
        nights.append(RunParams(as_of, p.grace_days, RunParams.batch_id_for(load_time), load_time, p.prefix))
    root = state_dir(spark, "item_history")
    for night in nights:
        rows = staging.accepted_rows(_staged_input(t, night, "commission_items"), night)
        if table is None:
            table = history.VersionedTable(spark, root, rows.schema)
        history.merge_night(table, rows)
    return table.read()


def adjustment_watermark_extract(spark, source_dir):
    """Incremental adjustment extract from a stored watermark of 2026-12-01 00:00:00."""
    t, p = _ctx(spark, source_dir)
    root = state_dir(spark, "watermarks")
    store = history.WatermarkStore(spark, f"{root}/marks")
    start = setting(spark, "adjustment_watermark", "2026-12-01 00:00:00")
    if store.get("adjustment_items") is None:
        store.set("adjustment_items", dt.datetime.fromisoformat(start))
    return history.incremental_extract(spark, extracts.adjustment_items_extract(t, p),
                                       "commission_adjustment_last_modified", store, "adjustment_items",
                                       f"{root}/adjustment_items")


def crm_pages_stream_ingest(spark, source_dir):
    return crm_ingest.ingest_pages(spark, stream_path(spark, source_dir, "crm_pages"), state_dir(spark, "crm_stream"))


def commission_items_stream(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return items_stream.stream_items(
        spark, t, stream_path(spark, source_dir, "wh_commission_item"), state_dir(spark, "items_stream"), p)


# -- metrics -----------------------------------------------------------------------------------
def _history(spark, source_dir):
    """The landed history, with the batches that the nightly job recorded below the state root, if any."""
    landed = Tables(spark, source_dir)["etl_metrics"]
    if not setting(spark, "state_root"):
        return landed
    return StagingStore(spark, state_dir(spark, "nightly")).history(landed)


def load_success_rate(spark, source_dir):
    return metrics.load_success_rate(_history(spark, source_dir))


def load_rollup(spark, source_dir):
    return metrics.load_rollup(_history(spark, source_dir))


def commission_kpis(spark, source_dir):
    return metrics.commission_kpis(_history(spark, source_dir))


def volume_trend(spark, source_dir):
    return metrics.volume_trend(_history(spark, source_dir))


def health_status(spark, source_dir):
    return metrics.health_status(_history(spark, source_dir))


def latest_batch_metrics(spark, source_dir):
    return metrics.latest_batch_metrics(_history(spark, source_dir))


def metrics_email_report(spark, source_dir):
    """The report figures of the latest batch; the per-table rollup is written beside them."""
    h = _history(spark, source_dir)
    out = state_dir(spark, "metrics_report")
    summary = metrics.metrics_email_report(h)
    latest = metrics.latest_batch_metrics(h)
    metrics.load_rollup(latest).write.mode("overwrite").parquet(f"{out}/rollup")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.schema(summary.schema).parquet(f"{out}/summary")


def missed_batches(spark, source_dir):
    return metrics.missed_batches(_history(spark, source_dir))


# -- reports over staging ---------------------------------------------------------------------------
def formatted_items(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.formatted_items(_staged_items(t, p), p.prefix)


def preview_items_as_written(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.preview_items_as_written(_staged_items(t, p), _accepted_crm(t, p), p.prefix, p.key_collation)


def preview_items_resolved(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.preview_items_resolved(_staged_items(t, p), _accepted_crm(t, p), p.prefix, p.key_collation)


def crm_match_rates(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.crm_match_rates(_staged_items(t, p), _accepted_crm(t, p), p.prefix, p.key_collation)


def crm_match_rates_collated(spark, source_dir):
    """Match rates with keys compared as databases do by default: case and trailing blanks don't count."""
    t, p = _ctx(spark, source_dir)
    return reports.crm_match_rates(_staged_items(t, p), _accepted_crm(t, p), p.prefix, "UTF8_LCASE_RTRIM")


def unmatched_accounts_crm(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.unmatched_accounts_crm(_staged_items(t, p), _accepted_crm(t, p, "commission_account")["commission_account"])


def crm_link_fanout(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.crm_link_fanout(_staged_items(t, p), _accepted_crm(t, p, "agency_company_identifier")["agency_company_identifier"])


def unified_preview(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.unified_preview(_staging_tables(t, p, staging.warehouse_inputs(t, p)))


def account_commission_gaps(spark, source_dir):
    t = Tables(spark, source_dir)
    return reports.account_commission_gaps(t["wh_commission_item"], t["wh_run"], t["wh_account"])


def agency_commission_statement(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return statements.agency_commission_statement(_staging_tables(t, p, staging.warehouse_inputs(t, p)), t["wh_agency"])


def account_agency_mismatch(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    crm_tables = _accepted_crm(t, p, "commission_account", "agency")
    return statements.account_agency_mismatch(_staged_items(t, p), crm_tables["commission_account"], crm_tables["agency"], p.prefix)


def items_as_staged(tables: Tables, night: RunParams) -> DataFrame:
    """The staged items of a past or present night: its active runs, and only items added until it was loaded."""
    added = F.col("commission_item_date_added")
    known = tables["wh_commission_item"].where(added.isNull() | (added <= ntz_literal(night.load_time)))
    return staging.accepted_rows(_staged_input(tables.with_table("wh_commission_item", known), night, "commission_items"), night)


def preview_changes(spark, source_dir):
    """What changed in the staged items since the night before.

    Both nights are staged from the landed items, so a night that runs again is never compared with itself.
    """
    t, p = _ctx(spark, source_dir)
    day = dt.timedelta(days=1)
    load_time = p.load_time - day
    before = replace(p, as_of=p.as_of - day, load_time=load_time, batch_id=RunParams.batch_id_for(load_time))
    return statements.preview_changes(items_as_staged(t, before), items_as_staged(t, p))


def rep_commission_preview(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.rep_commission_preview(_staged_items(t, p))


def agency_referral_payouts(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.agency_referral_payouts(_staged(t, p, "referral_payments"))


def adjustment_totals_by_type(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.adjustment_totals_by_type(_staged(t, p, "adjustment_items"))


def supplier_commission_totals(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.supplier_commission_totals(_staged_items(t, p))


def top_agencies_by_commission(spark, source_dir):
    t, p = _ctx(spark, source_dir)
    return reports.top_agencies_by_commission(_staged_items(t, p))


def run_over_run_volume(spark, source_dir):
    t = Tables(spark, source_dir)
    return reports.run_over_run_volume(t["wh_commission_item"], t["wh_run"])


def distinct_accounts_per_run_approx(spark, source_dir):
    t = Tables(spark, source_dir)
    return reports.distinct_accounts_per_run_approx(t["wh_commission_item"], t["wh_run"])


def net_billed_quantiles_approx(spark, source_dir):
    t = Tables(spark, source_dir)
    return reports.net_billed_quantiles_approx(t["wh_commission_item"], t["wh_account"])

