-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries, aligned_signal_grid
-- Long position with entry and exit events.
SELECT ts_code, trade_date, position, position = 1 AND prev = 0 AS entered, position = 0 AND prev = 1 AS exited
FROM (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) AS prev
  FROM (
    SELECT ts_code, trade_date, coalesce(last_value(CASE WHEN close IS NOT NULL THEN entry::INT END IGNORE NULLS)
      OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position
    FROM aligned_signal_grid
  )
)
