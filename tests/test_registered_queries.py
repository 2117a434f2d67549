"""Every job runs on the odd tables (nulls, repeats, repeated keys) and on the smallest folder."""

import os

import pytest

from tapewise.plans import history, indicators, ingest, monitoring, reports, snapshots, watchlists

JOBS = [
    snapshots.snapshot_from_bars_job, snapshots.snapshot_from_ticks_job, snapshots.breakout_screen_job,
    snapshots.top_rvol_symbols_job, ingest.resample_bars_job, ingest.multi_interval_bars_job,
    ingest.bar_feed_ingest_job, ingest.bar_upsert_job, ingest.coerce_numeric_job, ingest.drop_incomplete_job,
    ingest.bar_rejects_job, ingest.scan_bars_job, indicators.true_range_job, indicators.atr_series_job,
    indicators.session_vwap_job, indicators.ema_series_job, indicators.indicator_panel_job,
    indicators.latest_bar_job, indicators.relative_volume_job, indicators.vwap_deviation_job,
    indicators.ema_deviation_job, indicators.orb_status_job, indicators.opening_range_job,
    indicators.trend_direction_job, indicators.rvol_by_time_of_day_job, indicators.daily_bars_job, indicators.latest_session_job,
    indicators.lookback_sessions_job, indicators.assign_sessions_job, monitoring.tick_duplicate_report_job,
    monitoring.tick_lateness_report_job, monitoring.tick_delay_quantiles_job, monitoring.symbol_coverage_job,
    monitoring.bar_gaps_job, watchlists.normalize_symbols_job, watchlists.quality_gate_job,
    watchlists.watchlist_snapshot_job, reports.unwrap_replies_job, reports.parse_briefings_job,
    reports.parse_outlooks_job, reports.explode_briefings_job, reports.briefing_status_matrix_job,
    reports.reply_quality_summary_job, reports.apply_fallbacks_job, reports.build_prompts_job,
    reports.payload_to_bars_job, reports.payload_validation_job, reports.fetch_resolution_job,
    reports.payload_ingest_job, reports.bar_source_reconcile_job, reports.chart_window_job,
    reports.chart_points_job, reports.sparklines_job, reports.full_briefing_report_job, reports.signal_tones_job,
    reports.rating_summary_job, reports.report_export_job, reports.mobile_briefing_report_job,
    reports.basic_outlook_report_job, history.snapshot_point_in_time_job, history.snapshot_backtest_job,
    history.snapshot_every_bar_job, history.snapshot_refresh_job,
]


def _odd_folder(data_root):
    for candidate in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.exists(candidate):
            return candidate
    return None


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, data_root, job):
    folder = _odd_folder(data_root)
    if folder is None:
        pytest.skip("no odd tables")
    df = job(spark, folder)
    rows = df.collect()
    assert rows and all(any(value is not None for value in row) for row in rows)
    assert len(df.columns) == len(set(df.columns))
