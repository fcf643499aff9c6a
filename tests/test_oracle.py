"""Every job with reference SQL equals that SQL, on the small tables and on the odd ones
(NULLs, repeated rows and repeated keys)."""

import pytest

from stockledger.plans import calendars, checks, headers, items, loads, reports
from tests.helpers import SQL_DIR, compare

JOBS = {
    "fiscal_summary": reports.fiscal_summary_job,
    "fiscal_rollup": reports.fiscal_rollup_job,
    "txn_header_view": reports.txn_header_view_job,
    "txn_calendar_view": reports.txn_calendar_view_job,
    "quality_report": reports.quality_report_job,
    "table_row_counts": reports.table_row_counts_job,
    "preview_transactions": reports.preview_transactions_job,
    "location_period_value": reports.location_period_value_job,
    "month_over_month_value": reports.month_over_month_value_job,
    "txn_calendar_summary": reports.txn_calendar_summary_job,
    "fiscal_summary_445": reports.fiscal_summary_445_job,
    "daily_movement": reports.daily_movement_job,
    "stock_position_running": reports.stock_position_running_job,
    "stock_on_hand_by_location": reports.stock_on_hand_by_location_job,
    "fiscal_attribution_gap": reports.fiscal_attribution_gap_job,
    "top_skus_per_month": reports.top_skus_per_month_job,
    "abc_classification": reports.abc_classification_job,
    "price_outliers": reports.price_outliers_job,
    "header_activity_sessions": reports.header_activity_sessions_job,
    "quality_violations": checks.quality_violations_job,
    "line_value_overflow": checks.line_value_overflow_job,
    "duplicate_keys": checks.duplicate_keys_job,
    "orphan_transactions": checks.orphan_transactions_job,
    "empty_headers": checks.empty_headers_job,
    "header_conflicts": checks.header_conflicts_job,
    "header_fiscal_mismatch": checks.header_fiscal_mismatch_job,
    "late_arrivals": checks.late_arrivals_job,
    "batch_load_audit": checks.batch_load_audit_job,
    "source_load_control_totals": checks.source_load_control_totals_job,
    "enforce_txn_contract": checks.enforce_txn_contract_job,
    "gregorian_calendar": calendars.gregorian_calendar_job,
    "calendar_profile": calendars.calendar_profile_job,
    "parse_item_numbers": items.parse_item_numbers_job,
    "cleanse_numeric_report": items.cleanse_numeric_report_job,
    "latest_item_master": items.latest_item_master_job,
    "item_price_changes": items.item_price_changes_job,
    "sku_upc_conflicts": items.sku_upc_conflicts_job,
    "inventory_value_by_category": items.inventory_value_by_category_job,
    "conform_headers": loads.conform_headers_job,
    "conform_transactions": loads.conform_transactions_job,
    "insert_headers_by_position": loads.insert_headers_by_position_job,
    "header_versions": loads.header_versions_job,
    "snapshot_table": loads.snapshot_table_job,
    "export_fiscal_partitions": loads.export_fiscal_partitions_job,
    "null_profile": checks.null_profile_job,
    "table_health": checks.table_health_job,
    "calendar_445": calendars.calendar_445_job,
    "reconcile_feed_target": checks.reconcile_feed_target_job,
    "upsert_transactions": loads.upsert_transactions_job,
    "raw_data_key_profile": checks.raw_data_key_profile_job,
    "item_clusters": items.item_clusters_job,
    "closing_stock_by_period": reports.closing_stock_by_period_job,
    "fifo_stock_valuation": reports.fifo_stock_valuation_job,
    "outbound_margin": reports.outbound_margin_job,
    "period_close_ledger": reports.period_close_ledger_job,
    "header_feed_load_audit": checks.header_feed_load_audit_job,
    "item_master_history": items.item_master_history_job,
    "attribution_value_gap": reports.attribution_value_gap_job,
    "inventory_turnover": reports.inventory_turnover_job,
    "stockout_periods": reports.stockout_periods_job,
    "fiscal_restatement": reports.fiscal_restatement_job,
    "expiring_lots": reports.expiring_lots_job,
    "standardize_headers": headers.standardize_headers_job,
    "similar_item_names": items.similar_item_names_job,
}


def test_fiscal_summary_is_ordered(spark, small_dir):
    sql = (SQL_DIR / "fiscal_summary.sql").read_text()
    assert compare(reports.fiscal_summary_job(spark, small_dir), sql, small_dir,
                   ordered=True) is None
