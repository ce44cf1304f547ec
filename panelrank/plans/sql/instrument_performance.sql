-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries, aligned_signal_grid, position_flags, equity_curves
-- Per ETF metrics of the strategy.
SELECT ts_code, count(*) AS n_days, arg_max(cum_return, trade_date) AS total_return,
  pow(1 + arg_max(cum_return, trade_date), 365.0 / count(*)) - 1 AS annualized_return,
  min(dd) AS max_drawdown,
  CASE WHEN stddev_samp(ret) <> 0 THEN avg(ret) / stddev_samp(ret) * sqrt(365) END AS sharpe_ratio
FROM (SELECT *, equity / max(equity) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM equity_curves)
GROUP BY ts_code
