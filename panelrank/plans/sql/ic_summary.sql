-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, factor_ic_table
-- Per ETF and factor: count, mean, deviation, information ratio and positive share of the ICs.
SELECT ts_code, factor, count(ts_ic) AS n, avg(ts_ic) AS mean_ic, stddev_samp(ts_ic) AS std_ic,
  CASE WHEN stddev_samp(ts_ic) <> 0 THEN avg(ts_ic) / stddev_samp(ts_ic) END AS ic_ir,
  count(*) FILTER (WHERE ts_ic > 0) / count(ts_ic) AS positive_share
FROM factor_ic_table GROUP BY ts_code, factor
