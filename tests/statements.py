"""Jobs paired with the DuckDB statements that state what they return."""

from kabuline.plans import history_jobs as HJ, ingest_jobs, listing_jobs as LJ, response_jobs as RJ, store_jobs as SJ, tick_jobs as TJ, trade_order_jobs as OJ

PAIRS = {
    "listing_load": (LJ.listing_load, LJ.LISTING_LOAD_SQL),
    "code_and_market": (LJ.code_and_market, LJ.CODE_AND_MARKET_SQL),
    "usable_histories": (RJ.usable_histories, RJ.USABLE_HISTORIES_SQL),
    "eligible_codes": (LJ.eligible_codes, LJ.ELIGIBLE_CODES_SQL),
    "exclusion_flags": (LJ.exclusion_flags, LJ.EXCLUSION_FLAGS_SQL),
    "ticker_symbols": (LJ.ticker_symbols, LJ.TICKER_SYMBOLS_SQL),
    "duplicate_listing_codes": (LJ.duplicate_listing_codes, LJ.DUPLICATE_LISTING_CODES_SQL),
    "listing_bad_rows": (LJ.listing_bad_rows, LJ.LISTING_BAD_ROWS_SQL),
    "listing_changes": (LJ.listing_changes, LJ.LISTING_CHANGES_SQL),
    "listing_history": (LJ.listing_history, LJ.LISTING_HISTORY_SQL),
    "response_status": (RJ.response_status, RJ.RESPONSE_STATUS_SQL),
    "fetch_errors": (RJ.fetch_errors, RJ.FETCH_ERRORS_SQL),
    "fetch_coverage": (RJ.fetch_coverage, RJ.FETCH_COVERAGE_SQL),
    "run_summary": (RJ.run_summary, RJ.RUN_SUMMARY_SQL),
    "orphan_responses": (RJ.orphan_responses, RJ.ORPHAN_RESPONSES_SQL),
    "payload_quarantine": (RJ.payload_quarantine, RJ.PAYLOAD_QUARANTINE_SQL),
    "payload_bars": (RJ.payload_bars, RJ.PAYLOAD_BARS_SQL),
    "bar_local_time": (RJ.bar_local_time, RJ.BAR_LOCAL_TIME_SQL),
    "lookback_window": (RJ.lookback_window, RJ.LOOKBACK_WINDOW_SQL),
    "conform_bars": (RJ.conform_bars, RJ.CONFORM_BARS_SQL),
    "bar_revisions": (RJ.bar_revisions, RJ.BAR_REVISIONS_SQL),
    "bars_with_segment": (RJ.bars_with_segment, RJ.BARS_WITH_SEGMENT_SQL),
    "ingest_daily_history": (ingest_jobs.ingest_daily_history, RJ.INGEST_DAILY_HISTORY_SQL),
    "store_dedupe": (SJ.store_dedupe, SJ.STORE_DEDUPE_SQL),
    "daily_returns": (SJ.daily_returns, SJ.DAILY_RETURNS_SQL),
    "moving_averages": (SJ.moving_averages, SJ.MOVING_AVERAGES_SQL),
    "rolling_volatility": (SJ.rolling_volatility, SJ.ROLLING_VOLATILITY_SQL),
    "top_movers": (SJ.top_movers, SJ.TOP_MOVERS_SQL),
    "market_breadth": (SJ.market_breadth, SJ.MARKET_BREADTH_SQL),
    "volume_spikes": (SJ.volume_spikes, SJ.VOLUME_SPIKES_SQL),
    "weekly_bars": (SJ.weekly_bars, SJ.WEEKLY_BARS_SQL),
    "monthly_bars": (SJ.monthly_bars, SJ.MONTHLY_BARS_SQL),
    "high_low_52w": (SJ.high_low_52w, SJ.HIGH_LOW_52W_SQL),
    "max_drawdown": (SJ.max_drawdown, SJ.MAX_DRAWDOWN_SQL),
    "missing_bar_days": (SJ.missing_bar_days, SJ.MISSING_BAR_DAYS_SQL),
    "forward_fill_closes": (SJ.forward_fill_closes, SJ.FORWARD_FILL_CLOSES_SQL),
    "symbol_coverage": (SJ.symbol_coverage, SJ.SYMBOL_COVERAGE_SQL),
    "null_bar_report": (SJ.null_bar_report, SJ.NULL_BAR_REPORT_SQL),
    "ohlc_violations": (SJ.ohlc_violations, SJ.OHLC_VIOLATIONS_SQL),
    "latest_close": (SJ.latest_close, SJ.LATEST_CLOSE_SQL),
    "symbol_history": (SJ.symbol_history, SJ.SYMBOL_HISTORY_SQL),
    "symbol_histories": (SJ.symbol_histories, SJ.SYMBOL_HISTORIES_SQL),
    "forward_horizon": (SJ.forward_horizon, SJ.FORWARD_HORIZON_SQL),
    "chart_frame": (SJ.chart_frame, SJ.CHART_FRAME_SQL),
    "complete_price_history": (HJ.complete_price_history, HJ.COMPLETE_PRICE_HISTORY_SQL),
    "stock_screen": (HJ.stock_screen, HJ.STOCK_SCREEN_SQL),
    "forecast_backtest": (HJ.forecast_backtest, HJ.FORECAST_BACKTEST_SQL),
    "segment_index": (HJ.segment_index, HJ.SEGMENT_INDEX_SQL),
    "next_run_requests": (RJ.next_run_requests, RJ.NEXT_RUN_REQUESTS_SQL),
    "similar_stocks": (HJ.similar_stocks, HJ.SIMILAR_STOCKS_SQL),
    "volume_bars": (OJ.volume_bars, OJ.VOLUME_BARS_SQL),
    "trade_price_outliers": (OJ.trade_price_outliers, OJ.TRADE_PRICE_OUTLIERS_SQL),
    "trading_bursts": (OJ.trading_bursts, OJ.TRADING_BURSTS_SQL),
    "ticks_dedupe": (TJ.ticks_dedupe, TJ.TICKS_DEDUPE_SQL),
    "ticks_quarantine": (TJ.ticks_quarantine, TJ.TICKS_QUARANTINE_SQL),
    "daily_bars": (TJ.daily_bars, TJ.DAILY_BARS_SQL),
    "eligible_tick_bars": (TJ.eligible_tick_bars, TJ.ELIGIBLE_TICK_BARS_SQL),
    "intraday_bars": (TJ.intraday_bars, TJ.INTRADAY_BARS_SQL),
    "daily_vwap": (TJ.daily_vwap, TJ.DAILY_VWAP_SQL),
    "late_tick_report": (TJ.late_tick_report, TJ.LATE_TICK_REPORT_SQL),
    "approx_top_traded": (TJ.approx_top_traded, TJ.APPROX_TOP_TRADED_SQL),
    "approx_active_codes": (TJ.approx_active_codes, TJ.APPROX_ACTIVE_CODES_SQL),
    "sector_turnover": (TJ.sector_turnover, TJ.SECTOR_TURNOVER_SQL),
    "bar_reconciliation": (TJ.bar_reconciliation, TJ.BAR_RECONCILIATION_SQL),
}
