-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Interquartile fences and the scores outside.
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s WHERE s.v < q1 - 1.5 * (q3 - q1) OR s.v > q3 + 1.5 * (q3 - q1)) AS n_outliers,
  (SELECT count(*) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s WHERE s.v < q1 - 1.5 * (q3 - q1) OR s.v > q3 + 1.5 * (q3 - q1)) / NULLIF((SELECT count(*) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL)), 0) AS outlier_share
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL))
