-- uses: member_etf_map, code_watermarks, pending_load_ranges
-- New stock rows inside each listed stock's range, first arrival per key, stored keys dropped.
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, etf_code FROM (
  SELECT f.ts_code, f.d AS trade_date, CASE WHEN isfinite(f.open) THEN f.open END AS open, CASE WHEN isfinite(f.high) THEN f.high END AS high, CASE WHEN isfinite(f.low) THEN f.low END AS low, CASE WHEN isfinite(f.close) THEN f.close END AS close, CASE WHEN isfinite(f.pre_close) THEN f.pre_close END AS pre_close, CASE WHEN isfinite(f.change) THEN f.change END AS change, CASE WHEN isfinite(f.pct_chg) THEN f.pct_chg END AS pct_chg, CASE WHEN isfinite(f.vol) THEN f.vol END AS vol, CASE WHEN isfinite(f.amount) THEN f.amount END AS amount, m.etf_code,
    row_number() OVER (PARTITION BY f.ts_code, f.d ORDER BY f.arrival_id) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS d FROM stock_feed) f
  JOIN pending_load_ranges r ON r.ts_code = f.ts_code AND f.d BETWEEN r.start_date AND r.end_date
  JOIN member_etf_map m ON m.con_code = f.ts_code
) x WHERE rn = 1
AND NOT EXISTS (SELECT 1 FROM stock_daily s WHERE s.ts_code = x.ts_code AND CASE WHEN regexp_full_match(s.trade_date, '[0-9]{8}') THEN try_strptime(s.trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(s.trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s.trade_date, '%Y-%m-%d')::DATE END = x.trade_date)
