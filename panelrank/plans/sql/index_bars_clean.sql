-- Validated index bars: first arrival per key, pre_close = close - change.
SELECT ts_code, trade_date, name, open, low, high, close, change, pct_change, vol, amount, pe, pb, float_mv, total_mv, close - change AS pre_close, arrival_id
FROM (
  SELECT ts_code, d AS trade_date, name, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(close) THEN close END AS close, CASE WHEN isfinite(change) THEN change END AS change, CASE WHEN isfinite(pct_change) THEN pct_change END AS pct_change, CASE WHEN isfinite(vol) THEN vol END AS vol, CASE WHEN isfinite(amount) THEN amount END AS amount, CASE WHEN isfinite(pe) THEN pe END AS pe, CASE WHEN isfinite(pb) THEN pb END AS pb, CASE WHEN isfinite(float_mv) THEN float_mv END AS float_mv, CASE WHEN isfinite(total_mv) THEN total_mv END AS total_mv, arrival_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_code, d ORDER BY arrival_id) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS d FROM index_bars) WHERE d IS NOT NULL
  ) WHERE rn = 1
)
