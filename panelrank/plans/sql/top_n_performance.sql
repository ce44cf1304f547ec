-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries, aligned_signal_grid, position_flags, equity_curves, instrument_performance
-- Means of the four metrics, rounded half-even.
SELECT round_even(avg(total_return), 4) AS total_return, round_even(avg(annualized_return), 4) AS annualized_return,
  round_even(avg(max_drawdown), 4) AS max_drawdown, round_even(avg(sharpe_ratio), 4) AS sharpe_ratio
FROM instrument_performance
