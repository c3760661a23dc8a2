"""Catalogue of the named jobs, for the command line and for batch runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinscope.plans import interest, market, prices, quality, rankings, regimes, report, stateful, survey

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Prices
    "clean_prices": prices.clean_prices,
    "optional_source": prices.optional_source,
    "monthly_mean_price": prices.monthly_mean_price,
    "month_start_price": prices.month_start_price,
    "annual_price_points": prices.annual_price_points,
    "annual_returns": prices.annual_returns,
    "monthly_returns": prices.monthly_returns,
    "monthly_volatility": prices.monthly_volatility,
    "monthly_ohlc": prices.monthly_ohlc,
    "moving_average_30d": prices.moving_average_30d,
    "drawdown_from_peak": prices.drawdown_from_peak,
    "log_price_comparison": prices.log_price_comparison,
    "top_movers_monthly": prices.top_movers_monthly,
    "price_change_points": prices.price_change_points,
    # Search interest
    "clean_interest": interest.clean_interest,
    "interest_series": interest.interest_series,
    "interest_peaks": interest.interest_peaks,
    "interest_yoy_change": interest.interest_yoy_change,
    "interest_gap_fill": interest.interest_gap_fill,
    "interest_seasonality": interest.interest_seasonality,
    "interest_export_validation": interest.interest_export_validation,
    "interest_rescaled": interest.interest_rescaled,
    "interest_cross_term": interest.interest_cross_term,
    # Price and interest, regimes
    "price_interest_join": regimes.price_interest_join,
    "price_known_interest": regimes.price_known_interest,
    "market_index": market.market_index,
    "interest_forecast_backtest": market.interest_forecast_backtest,
    "regime_profile_ranges": market.regime_profile_ranges,
    "feature_vectors": regimes.feature_vectors,
    "market_regimes": regimes.market_regimes,
    "pooled_regimes": regimes.pooled_regimes,
    "single_asset_analysis": regimes.single_asset_analysis,
    "regime_duration": regimes.regime_duration,
    "regime_forward_returns": regimes.regime_forward_returns,
    "venue_lead_lag": quality.venue_lead_lag,
    "investor_profile_vs_market": survey.investor_profile_vs_market,
    "month_start_regimes": regimes.month_start_regimes,
    "regime_sizes": regimes.regime_sizes,
    "regime_profile": regimes.regime_profile,
    "regime_map": regimes.regime_map,
    "regime_transitions": regimes.regime_transitions,
    "regime_by_year": regimes.regime_by_year,
    "regime_centroids": stateful.regime_centroids_stored,
    "regimes_fixed_start": regimes.regimes_fixed_start,
    "monthly_feature_panel": regimes.monthly_feature_panel,
    "price_interest_correlation": regimes.price_interest_correlation,
    "interest_lead_lag": regimes.interest_lead_lag,
    "kmeans_k_selection": regimes.kmeans_k_selection,
    "regime_stability": regimes.regime_stability,
    # Investor survey
    "dense_year_grid": survey.dense_year_grid,
    "profile_estimate": survey.profile_estimate,
    "survey_share_totals": survey.survey_share_totals,
    "survey_release_conflicts": survey.survey_release_conflicts,
    # Data quality and venues
    "bad_price_rows_quarantine": quality.bad_price_rows_quarantine,
    "duplicate_price_lines": quality.duplicate_price_lines,
    "late_price_rows": quality.late_price_rows,
    "price_gap_report": quality.price_gap_report,
    "conflicting_closes": quality.conflicting_closes,
    "venue_price_spread": quality.venue_price_spread,
    "consensus_close": quality.consensus_close,
    "outlier_closes": quality.outlier_closes,
    "daily_gap_fill": quality.daily_gap_fill,
    "coin_coverage_summary": quality.coin_coverage_summary,
    "stage_row_counts": quality.stage_row_counts,
    "approx_daily_active_coins": quality.approx_daily_active_coins,
    "approx_monthly_active_files": quality.approx_monthly_active_files,
    "approx_monthly_close_quantiles": quality.approx_monthly_close_quantiles,
    "price_corrections_upsert": quality.price_corrections_upsert,
    # Rankings and catalogue
    "ranking_amounts_parse": rankings.ranking_amounts_parse,
    "rank_history": rankings.rank_history,
    "latest_rankings": rankings.latest_rankings,
    "market_cap_share": rankings.market_cap_share,
    "symbol_alias_lookup": rankings.symbol_alias_lookup,
    "symbol_resolution": rankings.symbol_resolution,
    "ranking_vs_price_check": rankings.ranking_vs_price_check,
    # Stored tables and streams
    "clean_prices_incremental": stateful.clean_prices_incremental,
    "price_partitioned_write": stateful.price_partitioned_write,
    "price_stream_clean": stateful.price_stream_clean,
    "monthly_price_stream": stateful.monthly_price_stream,
    "gap_fill_stream": stateful.gap_fill_stream,
    "interest_stream_latest": stateful.interest_stream_latest,
    "market_report_run": report.market_report_run,
}
