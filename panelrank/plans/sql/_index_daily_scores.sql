-- uses: index_bars_clean, index_factor_table, _index_ic_columns
-- Index daily scores.

SELECT ts_code, trade_date,
  CASE WHEN (z_volatility_ratio * ic_volatility_ratio) IS NOT NULL OR (z_deviation_5d * ic_deviation_5d) IS NOT NULL OR (z_prev_return * ic_prev_return) IS NOT NULL OR (z_momentum_7d * ic_momentum_7d) IS NOT NULL OR (z_volume_momentum_7d * ic_volume_momentum_7d) IS NOT NULL OR (z_momentum_21d * ic_momentum_21d) IS NOT NULL OR (z_volatility_21d * ic_volatility_21d) IS NOT NULL OR (z_bias_10d * ic_bias_10d) IS NOT NULL THEN coalesce(z_volatility_ratio * ic_volatility_ratio, 0) + coalesce(z_deviation_5d * ic_deviation_5d, 0) + coalesce(z_prev_return * ic_prev_return, 0) + coalesce(z_momentum_7d * ic_momentum_7d, 0) + coalesce(z_volume_momentum_7d * ic_volume_momentum_7d, 0) + coalesce(z_momentum_21d * ic_momentum_21d, 0) + coalesce(z_volatility_21d * ic_volatility_21d, 0) + coalesce(z_bias_10d * ic_bias_10d, 0) END AS etf_score
FROM (
  SELECT ts_code, trade_date, CASE WHEN volatility_ratio IS NOT NULL AND count(volatility_ratio) OVER d >= 2 THEN (volatility_ratio - avg(volatility_ratio) OVER d) / NULLIF(stddev_samp(volatility_ratio) OVER d, 0) END AS z_volatility_ratio, CASE WHEN deviation_5d IS NOT NULL AND count(deviation_5d) OVER d >= 2 THEN (deviation_5d - avg(deviation_5d) OVER d) / NULLIF(stddev_samp(deviation_5d) OVER d, 0) END AS z_deviation_5d, CASE WHEN prev_return IS NOT NULL AND count(prev_return) OVER d >= 2 THEN (prev_return - avg(prev_return) OVER d) / NULLIF(stddev_samp(prev_return) OVER d, 0) END AS z_prev_return, CASE WHEN momentum_7d IS NOT NULL AND count(momentum_7d) OVER d >= 2 THEN (momentum_7d - avg(momentum_7d) OVER d) / NULLIF(stddev_samp(momentum_7d) OVER d, 0) END AS z_momentum_7d, CASE WHEN volume_momentum_7d IS NOT NULL AND count(volume_momentum_7d) OVER d >= 2 THEN (volume_momentum_7d - avg(volume_momentum_7d) OVER d) / NULLIF(stddev_samp(volume_momentum_7d) OVER d, 0) END AS z_volume_momentum_7d, CASE WHEN momentum_21d IS NOT NULL AND count(momentum_21d) OVER d >= 2 THEN (momentum_21d - avg(momentum_21d) OVER d) / NULLIF(stddev_samp(momentum_21d) OVER d, 0) END AS z_momentum_21d, CASE WHEN volatility_21d IS NOT NULL AND count(volatility_21d) OVER d >= 2 THEN (volatility_21d - avg(volatility_21d) OVER d) / NULLIF(stddev_samp(volatility_21d) OVER d, 0) END AS z_volatility_21d, CASE WHEN bias_10d IS NOT NULL AND count(bias_10d) OVER d >= 2 THEN (bias_10d - avg(bias_10d) OVER d) / NULLIF(stddev_samp(bias_10d) OVER d, 0) END AS z_bias_10d,
    volatility_ratio_ic AS ic_volatility_ratio, deviation_5d_ic AS ic_deviation_5d, prev_return_ic AS ic_prev_return, momentum_7d_ic AS ic_momentum_7d, volume_momentum_7d_ic AS ic_volume_momentum_7d, momentum_21d_ic AS ic_momentum_21d, volatility_21d_ic AS ic_volatility_21d, bias_10d_ic AS ic_bias_10d
  FROM _index_ic_columns
  WINDOW d AS (PARTITION BY trade_date)
)
