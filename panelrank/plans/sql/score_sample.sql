-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Hash-ordered sample of at most 5000 scores.
SELECT ts_code, trade_date, etf_score FROM robust_scores_signals WHERE etf_score IS NOT NULL
ORDER BY md5('42:' || ts_code || ':' || strftime(trade_date, '%Y-%m-%d')), ts_code, trade_date LIMIT 5000
