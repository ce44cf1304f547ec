-- uses: fund_bars_clean, etf_factor_table
-- Daily leaders by 21-row momentum (average rank, descending).
SELECT * FROM (
  SELECT ts_code, trade_date, momentum_21d,
    rank() OVER (PARTITION BY trade_date ORDER BY momentum_21d DESC) + (count(*) OVER (PARTITION BY trade_date, momentum_21d) - 1) / 2.0 AS avg_rank
  FROM etf_factor_table WHERE momentum_21d IS NOT NULL
) WHERE avg_rank <= 10
