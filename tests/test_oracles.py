"""Every query with a SQL statement of its result, compared with DuckDB at sf0.01 and on odd rows."""

import pytest

from ledgerline import jobs
from ledgerline.operators import cleaning, crm as crm_reports, extracts, metrics, quality, reports
from ledgerline.schemas import CRM_OBJECTS
from ledgerline.sources import crm
from tests.compare import assert_same_bag

ORACLES = {
    "active_runs": extracts.ACTIVE_RUNS_SQL,
    "commission_items_extract": extracts.COMMISSION_ITEMS_EXTRACT_SQL,
    "referral_payments_extract": extracts.REFERRAL_PAYMENTS_EXTRACT_SQL,
    "adjustment_items_extract": extracts.ADJUSTMENT_ITEMS_EXTRACT_SQL,
    "clean_money": cleaning.CLEAN_MONEY_SQL,
    "clean_rates": cleaning.CLEAN_RATES_SQL,
    "clean_numeric_text": cleaning.CLEAN_NUMERIC_TEXT_SQL,
    "clean_timestamps": cleaning.CLEAN_TIMESTAMPS_SQL,
    "archived_number_cleaning": cleaning.ARCHIVED_NUMBER_CLEANING_SQL,
    "late_item_changes": quality.LATE_ITEM_CHANGES_SQL,
    "duplicate_item_ids": quality.DUPLICATE_ITEM_IDS_SQL,
    "agency_fanout_items": quality.AGENCY_FANOUT_ITEMS_SQL,
    "orphan_fact_report": quality.ORPHAN_FACT_REPORT_SQL,
    "load_success_rate": metrics.LOAD_SUCCESS_RATE_SQL,
    "load_rollup": metrics.LOAD_ROLLUP_SQL,
    "commission_kpis": metrics.COMMISSION_KPIS_SQL,
    "health_status": metrics.HEALTH_STATUS_SQL,
    "volume_trend": metrics.VOLUME_TREND_SQL,
    "latest_batch_metrics": metrics.LATEST_BATCH_METRICS_SQL,
    "metrics_email_report": metrics.METRICS_EMAIL_REPORT_SQL,
    "missed_batches": metrics.MISSED_BATCHES_SQL,
    "run_over_run_volume": reports.RUN_OVER_RUN_VOLUME_SQL,
    "referral_rep_mismatch": reports.REFERRAL_REP_MISMATCH_SQL,
    "account_commission_gaps": reports.ACCOUNT_COMMISSION_GAPS_SQL,
    "crm_page_records": crm.CRM_PAGE_RECORDS_SQL,
    "crm_duplicate_records": crm_reports.CRM_DUPLICATE_RECORDS_SQL,
}
LIVE = {f"crm_{'agency_company' if o == 'agency_company_identifier' else o}": crm.live_records_sql(o) for o in CRM_OBJECTS}
ORACLES.update(LIVE)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_bag(df, source_dir, ORACLES[name])
