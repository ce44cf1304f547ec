-- uses: index_bars_clean, index_factor_table, _index_ic_columns, _index_daily_scores, industry_robust_scores
-- Top-5 industry rotation on index closes: means of the four per-index metrics.
WITH entries AS (
  SELECT ts_code, trade_date, coalesce(avg_rank <= 5, false) AS entry FROM (
    SELECT ts_code, trade_date, CASE WHEN score_rank IS NOT NULL THEN rank() OVER (PARTITION BY trade_date ORDER BY score_rank DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY trade_date, score_rank) - 1) / 2.0 END AS avg_rank
    FROM industry_robust_scores)
),
grid AS (
  SELECT c.ts_code, d.trade_date, p.close, coalesce(e.entry, false) AS entry
  FROM (SELECT DISTINCT trade_date FROM index_bars_clean INTERSECT SELECT DISTINCT trade_date FROM entries) d
  CROSS JOIN (SELECT DISTINCT ts_code FROM index_bars_clean INTERSECT SELECT DISTINCT ts_code FROM entries) c
  LEFT JOIN index_bars_clean p ON p.ts_code = c.ts_code AND p.trade_date = d.trade_date
  LEFT JOIN entries e ON e.ts_code = c.ts_code AND e.trade_date = d.trade_date
),
pos AS (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) AS prev FROM (
    SELECT *, coalesce(last_value(CASE WHEN close IS NOT NULL THEN entry::INT END IGNORE NULLS)
      OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position,
      last_value(close IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px
    FROM grid)
),
g AS (
  SELECT ts_code, trade_date,
    (CASE WHEN prev = 1 THEN px / NULLIF(lag(px) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) ELSE 1 END)
    * (CASE WHEN position = 1 AND prev = 0 THEN 1 / 1.0001 WHEN position = 0 AND prev = 1 THEN 1 - 0.0001 ELSE 1 END) AS g
  FROM pos
),
curve AS (
  SELECT ts_code, trade_date, g - 1 AS ret, 1000000 * eq AS equity, eq - 1 AS cum_return FROM (
    SELECT *, product(g) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq FROM g)
),
perf AS (
  SELECT ts_code, arg_max(cum_return, trade_date) AS total_return,
    pow(1 + arg_max(cum_return, trade_date), 365.0 / count(*)) - 1 AS annualized_return, min(dd) AS max_drawdown,
    CASE WHEN stddev_samp(ret) <> 0 THEN avg(ret) / stddev_samp(ret) * sqrt(365) END AS sharpe_ratio
  FROM (SELECT *, equity / max(equity) OVER (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM curve)
  GROUP BY ts_code
)
SELECT round_even(avg(total_return), 4) AS total_return, round_even(avg(annualized_return), 4) AS annualized_return,
  round_even(avg(max_drawdown), 4) AS max_drawdown, round_even(avg(sharpe_ratio), 4) AS sharpe_ratio
FROM perf
