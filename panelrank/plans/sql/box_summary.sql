-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Box plot numbers.
SELECT q1, med AS median, q3,
  (SELECT min(v) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s WHERE s.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(v) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s WHERE s.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s WHERE s.v < q1 - 1.5 * (q3 - q1) OR s.v > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL))
