-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Bias-corrected skewness and excess kurtosis.
SELECT count(v) AS n, CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN skewness(v) END AS skewness, CASE WHEN count(v) >= 4 AND var_pop(v) > 0 THEN kurtosis(v) END AS kurtosis FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL)
