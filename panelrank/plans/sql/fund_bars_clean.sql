-- Validated ETF bars: first arrival per (ts_code, parsed date); NaN and infinities read as NULL.
SELECT ts_code, d AS trade_date, CASE WHEN isfinite(pre_close) THEN pre_close END AS pre_close, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, CASE WHEN isfinite(change) THEN change END AS change, CASE WHEN isfinite(pct_chg) THEN pct_chg END AS pct_chg, CASE WHEN isfinite(vol) THEN vol END AS vol, CASE WHEN isfinite(amount) THEN amount END AS amount, arrival_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code, d ORDER BY arrival_id) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS d FROM fund_bars) WHERE d IS NOT NULL
) WHERE rn = 1
