-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries, aligned_signal_grid, position_flags
-- Account value of an all-in account per ETF.
SELECT ts_code, trade_date, position, g - 1 AS ret, 1000000 * eq AS equity, eq - 1 AS cum_return
FROM (
  SELECT *, product(g) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq
  FROM (
    SELECT p.ts_code, p.trade_date, p.position,
      (CASE WHEN coalesce(lag(p.position) OVER s, 0) = 1 THEN px / NULLIF(lag(px) OVER s, 0) ELSE 1 END)
      * (CASE WHEN p.entered THEN 1 / 1.0001 WHEN p.exited THEN 1 - 0.0001 ELSE 1 END) AS g
    FROM position_flags p JOIN (
      SELECT ts_code, trade_date, last_value(close IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px FROM aligned_signal_grid
    ) a USING (ts_code, trade_date)
    WINDOW s AS (PARTITION BY p.ts_code ORDER BY p.trade_date)
  )
)
