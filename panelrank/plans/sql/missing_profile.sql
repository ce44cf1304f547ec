-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Missing score counts.
SELECT count(*) AS n_total, count(etf_score) AS n_valid, count(*) - count(etf_score) AS n_missing, (count(*) - count(etf_score)) / NULLIF(count(*), 0) AS missing_share FROM robust_scores_signals
