-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Nine quantiles, one row each.
SELECT p.prob, CASE WHEN p.prob = 0.01 THEN q.p01 WHEN p.prob = 0.05 THEN q.p05 WHEN p.prob = 0.1 THEN q.p10 WHEN p.prob = 0.25 THEN q.p25 WHEN p.prob = 0.5 THEN q.p50 WHEN p.prob = 0.75 THEN q.p75 WHEN p.prob = 0.9 THEN q.p90 WHEN p.prob = 0.95 THEN q.p95 WHEN p.prob = 0.99 THEN q.p99 END AS value FROM (VALUES (0.01::DOUBLE), (0.05::DOUBLE), (0.1::DOUBLE), (0.25::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE), (0.9::DOUBLE), (0.95::DOUBLE), (0.99::DOUBLE)) p(prob), (SELECT quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99 FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL)) q
