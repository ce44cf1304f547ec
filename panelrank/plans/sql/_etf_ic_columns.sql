-- uses: fund_bars_clean, etf_factor_table
-- Factors with their rolling 60-row ICs side by side.

SELECT ts_code, trade_date, volatility_ratio, deviation_5d, prev_return, momentum_7d, volume_momentum_7d, momentum_21d, volatility_21d, bias_10d,
  CASE WHEN r_volatility_ratio IS NOT NULL THEN least(greatest(r_volatility_ratio, -1), 1) END AS volatility_ratio_ic,
  CASE WHEN r_deviation_5d IS NOT NULL THEN least(greatest(r_deviation_5d, -1), 1) END AS deviation_5d_ic,
  CASE WHEN r_prev_return IS NOT NULL THEN least(greatest(r_prev_return, -1), 1) END AS prev_return_ic,
  CASE WHEN r_momentum_7d IS NOT NULL THEN least(greatest(r_momentum_7d, -1), 1) END AS momentum_7d_ic,
  CASE WHEN r_volume_momentum_7d IS NOT NULL THEN least(greatest(r_volume_momentum_7d, -1), 1) END AS volume_momentum_7d_ic,
  CASE WHEN r_momentum_21d IS NOT NULL THEN least(greatest(r_momentum_21d, -1), 1) END AS momentum_21d_ic,
  CASE WHEN r_volatility_21d IS NOT NULL THEN least(greatest(r_volatility_21d, -1), 1) END AS volatility_21d_ic,
  CASE WHEN r_bias_10d IS NOT NULL THEN least(greatest(r_bias_10d, -1), 1) END AS bias_10d_ic
FROM (
  SELECT ts_code, trade_date, volatility_ratio, deviation_5d, prev_return, momentum_7d, volume_momentum_7d, momentum_21d, volatility_21d, bias_10d,
    CASE WHEN count(x_volatility_ratio) OVER w >= 20 THEN covar_samp(x_volatility_ratio, y_volatility_ratio) OVER w / NULLIF(stddev_samp(x_volatility_ratio) OVER w * stddev_samp(y_volatility_ratio) OVER w, 0) END AS r_volatility_ratio,
    CASE WHEN count(x_deviation_5d) OVER w >= 20 THEN covar_samp(x_deviation_5d, y_deviation_5d) OVER w / NULLIF(stddev_samp(x_deviation_5d) OVER w * stddev_samp(y_deviation_5d) OVER w, 0) END AS r_deviation_5d,
    CASE WHEN count(x_prev_return) OVER w >= 20 THEN covar_samp(x_prev_return, y_prev_return) OVER w / NULLIF(stddev_samp(x_prev_return) OVER w * stddev_samp(y_prev_return) OVER w, 0) END AS r_prev_return,
    CASE WHEN count(x_momentum_7d) OVER w >= 20 THEN covar_samp(x_momentum_7d, y_momentum_7d) OVER w / NULLIF(stddev_samp(x_momentum_7d) OVER w * stddev_samp(y_momentum_7d) OVER w, 0) END AS r_momentum_7d,
    CASE WHEN count(x_volume_momentum_7d) OVER w >= 20 THEN covar_samp(x_volume_momentum_7d, y_volume_momentum_7d) OVER w / NULLIF(stddev_samp(x_volume_momentum_7d) OVER w * stddev_samp(y_volume_momentum_7d) OVER w, 0) END AS r_volume_momentum_7d,
    CASE WHEN count(x_momentum_21d) OVER w >= 20 THEN covar_samp(x_momentum_21d, y_momentum_21d) OVER w / NULLIF(stddev_samp(x_momentum_21d) OVER w * stddev_samp(y_momentum_21d) OVER w, 0) END AS r_momentum_21d,
    CASE WHEN count(x_volatility_21d) OVER w >= 20 THEN covar_samp(x_volatility_21d, y_volatility_21d) OVER w / NULLIF(stddev_samp(x_volatility_21d) OVER w * stddev_samp(y_volatility_21d) OVER w, 0) END AS r_volatility_21d,
    CASE WHEN count(x_bias_10d) OVER w >= 20 THEN covar_samp(x_bias_10d, y_bias_10d) OVER w / NULLIF(stddev_samp(x_bias_10d) OVER w * stddev_samp(y_bias_10d) OVER w, 0) END AS r_bias_10d
  FROM (
    SELECT *,
    CASE WHEN volatility_ratio IS NOT NULL AND nr IS NOT NULL THEN volatility_ratio END AS x_volatility_ratio, CASE WHEN volatility_ratio IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_volatility_ratio,
    CASE WHEN deviation_5d IS NOT NULL AND nr IS NOT NULL THEN deviation_5d END AS x_deviation_5d, CASE WHEN deviation_5d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_deviation_5d,
    CASE WHEN prev_return IS NOT NULL AND nr IS NOT NULL THEN prev_return END AS x_prev_return, CASE WHEN prev_return IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_prev_return,
    CASE WHEN momentum_7d IS NOT NULL AND nr IS NOT NULL THEN momentum_7d END AS x_momentum_7d, CASE WHEN momentum_7d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_momentum_7d,
    CASE WHEN volume_momentum_7d IS NOT NULL AND nr IS NOT NULL THEN volume_momentum_7d END AS x_volume_momentum_7d, CASE WHEN volume_momentum_7d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_volume_momentum_7d,
    CASE WHEN momentum_21d IS NOT NULL AND nr IS NOT NULL THEN momentum_21d END AS x_momentum_21d, CASE WHEN momentum_21d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_momentum_21d,
    CASE WHEN volatility_21d IS NOT NULL AND nr IS NOT NULL THEN volatility_21d END AS x_volatility_21d, CASE WHEN volatility_21d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_volatility_21d,
    CASE WHEN bias_10d IS NOT NULL AND nr IS NOT NULL THEN bias_10d END AS x_bias_10d, CASE WHEN bias_10d IS NOT NULL AND nr IS NOT NULL THEN nr END AS y_bias_10d
    FROM (SELECT *, lead(prev_return) OVER (PARTITION BY ts_code ORDER BY trade_date) AS nr FROM etf_factor_table)
  )
  WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
