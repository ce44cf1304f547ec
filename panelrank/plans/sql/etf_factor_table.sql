-- uses: fund_bars_clean
-- Eight factors per clean ETF bar; offsets count rows.

SELECT ts_code, trade_date,
  CASE WHEN isfinite(volatility_ratio) THEN volatility_ratio END AS volatility_ratio, CASE WHEN isfinite(deviation_5d) THEN deviation_5d END AS deviation_5d, CASE WHEN isfinite(prev_return) THEN prev_return END AS prev_return, CASE WHEN isfinite(momentum_7d) THEN momentum_7d END AS momentum_7d, CASE WHEN isfinite(volume_momentum_7d) THEN volume_momentum_7d END AS volume_momentum_7d, CASE WHEN isfinite(momentum_21d) THEN momentum_21d END AS momentum_21d, CASE WHEN isfinite(volatility_21d) THEN volatility_21d END AS volatility_21d, CASE WHEN isfinite(bias_10d) THEN bias_10d END AS bias_10d
FROM (
  SELECT ts_code, trade_date,
    pct_chg / NULLIF((high - low) / NULLIF(pre_close, 0), 0) AS volatility_ratio,
    (close - ma5) / NULLIF(ma5, 0) AS deviation_5d,
    close / NULLIF(lag(close, 1) OVER s, 0) - 1 AS prev_return,
    close / NULLIF(lag(close, 7) OVER s, 0) - 1 AS momentum_7d,
    vol / NULLIF(lag(vol, 7) OVER s, 0) - 1 AS volume_momentum_7d,
    close / NULLIF(lag(close, 21) OVER s, 0) - 1 AS momentum_21d,
    CASE WHEN count(daily_return) OVER w21 = 21 THEN stddev_samp(daily_return) OVER w21 END AS volatility_21d,
    (close - ma10) / NULLIF(ma10, 0) AS bias_10d
  FROM (
    SELECT *, f / NULLIF(lag(f) OVER s, 0) - 1 AS daily_return,
      CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5,
      CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma10
    FROM (
      SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM fund_bars_clean
    )
    WINDOW s AS (PARTITION BY ts_code ORDER BY trade_date),
           w5 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
  )
  WINDOW s AS (PARTITION BY ts_code ORDER BY trade_date),
         w21 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
