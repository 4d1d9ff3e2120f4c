"""The input tables that each of the main jobs is allowed to read."""

STOCK = "stock_rows"
MASTER = "product_master"
LINES = "report_lines"
GENERAL, SPECIAL = CATALOGS = "general_catalog", "special_catalog"
HISTORY = "stock_snapshots"
PREVIOUS = "previous_stock"
BOOKS, JSON = "site_workbooks", "site_json_files"

_JOBS_BY_INPUTS = {
    (STOCK,): """approx_distinct_products approx_heavy_codes availability_mismatch
        conflicting_readings intraday_drift prepare_stock reference_warehouse_by_name
        report_quality_profile stock_change_history stock_readings stock_row_quarantine
        stream_current_stock stream_warehouse_totals warehouse_axis""",
    (MASTER,): "barcode_audit line_classifier master_duplicate_codes prepare_master",
    (HISTORY,): """days_of_cover lookback_history snapshot_calendar snapshot_on_date
        stock_as_of_every_day stock_forecast stock_pattern_clusters stock_trend_slopes stockout_risk
        stockout_spells unusual_stock_drops weekly_stock_summary""",
    CATALOGS: "catalog_conflicts combine_catalogs",
    (STOCK, SPECIAL): "stream_watchlist_alerts",
    (
        STOCK,
        MASTER,
    ): """abc_classes approx_stock_quantiles barcode_identity_groups same_day_rerun
        stock_valuation_rollup stream_daily_snapshot stream_snapshot_ledger unknown_code_matches""",
    (STOCK, MASTER, LINES): "keyword_search",
    (STOCK, MASTER, PREVIOUS): "run_state_carry_over",
    (
        STOCK,
        MASTER,
        HISTORY,
    ): """lookback_coverage snapshot_backfill snapshot_reconciliation
        snapshot_write_once""",
    (STOCK, MASTER, HISTORY, LINES): "top_movers_per_line",
    (STOCK, MASTER, HISTORY, GENERAL): "trend_gaps trend_report",
    (STOCK, MASTER, HISTORY, SPECIAL): "watchlist_replay",
    (
        STOCK,
        MASTER,
        GENERAL,
        LINES,
    ): "line_report line_workbook_export report_column_widths",
    (STOCK, MASTER, *CATALOGS): """flagged_products_in_stock nested_feed_publish_gate
        spelling_variants transfer_candidates""",
    (STOCK, MASTER, *CATALOGS, LINES): "nested_feed nested_feed_sync search_feed",
    (STOCK, MASTER, *CATALOGS, HISTORY): "unknown_codes watchlist_report",
    (STOCK, MASTER, *CATALOGS, HISTORY, PREVIOUS): "consolidate_stock",
    (STOCK, MASTER, *CATALOGS, HISTORY, PREVIOUS, LINES): "daily_run stage_counts",
    (MASTER, LINES): "keyword_index",
    (MASTER, HISTORY): "dead_stock",
    (MASTER, HISTORY, GENERAL): "trend_history_by_line",
    (MASTER, HISTORY, GENERAL, LINES): "line_in_stock_rate",
    (MASTER, *CATALOGS, LINES): "feed_schema_violations",
    (MASTER, BOOKS): "master_upsert",
    (
        BOOKS,
    ): """catalog_workbook_ingest cross_site_stock input_file_check master_workbook_ingest
        site_feed_files stock_report_ingest stream_workbook_ingest workbook_scan""",
    (JSON,): "previous_stock_import snapshot_json_import",
    (BOOKS, JSON): """site_consolidated_workbooks site_run_from_files site_run_warnings
        site_trend_workbooks site_watchlist_workbooks stream_site_runs""",
}
INPUTS = {
    job: tables for tables, jobs in _JOBS_BY_INPUTS.items() for job in jobs.split()
}
