-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Score summary per day.
SELECT trade_date, count(etf_score) AS count, avg(etf_score) AS mean, stddev_samp(etf_score) AS std, min(etf_score) AS min, quantile_cont(etf_score, 0.01) AS p01, quantile_cont(etf_score, 0.05) AS p05, quantile_cont(etf_score, 0.1) AS p10, quantile_cont(etf_score, 0.25) AS p25, quantile_cont(etf_score, 0.5) AS p50, quantile_cont(etf_score, 0.75) AS p75, quantile_cont(etf_score, 0.9) AS p90, quantile_cont(etf_score, 0.95) AS p95, quantile_cont(etf_score, 0.99) AS p99, max(etf_score) AS max FROM robust_scores_signals GROUP BY trade_date
