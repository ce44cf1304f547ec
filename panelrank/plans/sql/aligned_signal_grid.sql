-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals, top_n_entries
-- Common days x common codes with close and entry.
SELECT c.ts_code, d.trade_date, p.close, coalesce(e.entry, false) AS entry
FROM (SELECT DISTINCT trade_date FROM fund_bars_clean INTERSECT SELECT DISTINCT trade_date FROM top_n_entries) d
CROSS JOIN (SELECT DISTINCT ts_code FROM fund_bars_clean INTERSECT SELECT DISTINCT ts_code FROM top_n_entries) c
LEFT JOIN fund_bars_clean p ON p.ts_code = c.ts_code AND p.trade_date = d.trade_date
LEFT JOIN top_n_entries e ON e.ts_code = c.ts_code AND e.trade_date = d.trade_date
