-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries
-- Daily count of selected, newly entered and dropped ETFs.
SELECT trade_date, count(*) FILTER (WHERE entry) AS n_selected,
  count(*) FILTER (WHERE entry AND NOT prev) AS n_entered,
  count(*) FILTER (WHERE NOT entry AND prev) AS n_dropped
FROM (SELECT trade_date, entry, coalesce(lag(entry) OVER (PARTITION BY ts_code ORDER BY trade_date), false) AS prev FROM top_n_entries)
GROUP BY trade_date
