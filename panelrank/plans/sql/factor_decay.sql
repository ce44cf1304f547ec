-- uses: fund_bars_clean, etf_factor_table
-- Whole-history correlation of each factor with the 1, 5 and 20 row forward return, per ETF.
WITH fwd AS (
  SELECT ts_code, trade_date,
    lead(close, 1) OVER s / NULLIF(close, 0) - 1 AS fwd1,
    lead(close, 5) OVER s / NULLIF(close, 0) - 1 AS fwd5,
    lead(close, 20) OVER s / NULLIF(close, 0) - 1 AS fwd20
  FROM fund_bars_clean WINDOW s AS (PARTITION BY ts_code ORDER BY trade_date)
),
fx AS (SELECT f.*, w.fwd1, w.fwd5, w.fwd20 FROM etf_factor_table f JOIN fwd w USING (ts_code, trade_date)),
pairs AS (
  SELECT ts_code, factor, horizon, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y
  FROM (SELECT ts_code, 'volatility_ratio' AS factor, 1 AS horizon, volatility_ratio AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'volatility_ratio' AS factor, 5 AS horizon, volatility_ratio AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'volatility_ratio' AS factor, 20 AS horizon, volatility_ratio AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'deviation_5d' AS factor, 1 AS horizon, deviation_5d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'deviation_5d' AS factor, 5 AS horizon, deviation_5d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'deviation_5d' AS factor, 20 AS horizon, deviation_5d AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'prev_return' AS factor, 1 AS horizon, prev_return AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'prev_return' AS factor, 5 AS horizon, prev_return AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'prev_return' AS factor, 20 AS horizon, prev_return AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_7d' AS factor, 1 AS horizon, momentum_7d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_7d' AS factor, 5 AS horizon, momentum_7d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_7d' AS factor, 20 AS horizon, momentum_7d AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'volume_momentum_7d' AS factor, 1 AS horizon, volume_momentum_7d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'volume_momentum_7d' AS factor, 5 AS horizon, volume_momentum_7d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'volume_momentum_7d' AS factor, 20 AS horizon, volume_momentum_7d AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_21d' AS factor, 1 AS horizon, momentum_21d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_21d' AS factor, 5 AS horizon, momentum_21d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'momentum_21d' AS factor, 20 AS horizon, momentum_21d AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'volatility_21d' AS factor, 1 AS horizon, volatility_21d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'volatility_21d' AS factor, 5 AS horizon, volatility_21d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'volatility_21d' AS factor, 20 AS horizon, volatility_21d AS x, fwd20 AS y FROM fx UNION ALL SELECT ts_code, 'bias_10d' AS factor, 1 AS horizon, bias_10d AS x, fwd1 AS y FROM fx UNION ALL SELECT ts_code, 'bias_10d' AS factor, 5 AS horizon, bias_10d AS x, fwd5 AS y FROM fx UNION ALL SELECT ts_code, 'bias_10d' AS factor, 20 AS horizon, bias_10d AS x, fwd20 AS y FROM fx)
)
SELECT ts_code, factor, horizon::INT AS horizon, count(x) AS n_pairs,
  CASE WHEN count(x) >= 20 AND covar_samp(x, y) / NULLIF(stddev_samp(x) * stddev_samp(y), 0) IS NOT NULL
       THEN least(greatest(covar_samp(x, y) / NULLIF(stddev_samp(x) * stddev_samp(y), 0), -1), 1) END AS ic
FROM pairs GROUP BY ts_code, factor, horizon
