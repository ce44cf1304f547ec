-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Mean non-null score per key.
SELECT ts_code, trade_date, avg(etf_score) AS mean_score FROM robust_scores_signals WHERE etf_score IS NOT NULL GROUP BY ts_code, trade_date
