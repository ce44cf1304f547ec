-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- ECDF at each distinct value.
SELECT v AS value, n_le, n_le / (SELECT count(*) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL)) AS ecdf FROM (SELECT v, sum(count(*)) OVER (ORDER BY v) AS n_le FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) GROUP BY v)
