-- uses: load_universe
-- Replay of landing runs with one table-wide watermark.
WITH c AS (
  SELECT * FROM (
    SELECT batch_no, arrival_id, ts_code, d AS trade_date, CASE WHEN isfinite(pre_close) THEN pre_close END AS pre_close, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, CASE WHEN isfinite(change) THEN change END AS change, CASE WHEN isfinite(pct_chg) THEN pct_chg END AS pct_chg, CASE WHEN isfinite(vol) THEN vol END AS vol, CASE WHEN isfinite(amount) THEN amount END AS amount,
      row_number() OVER (PARTITION BY batch_no, ts_code, d ORDER BY arrival_id) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS d FROM fund_bars)
    WHERE d IS NOT NULL AND d <= DATE '2026-06-30' AND ts_code IN (SELECT code FROM load_universe WHERE kind = 'fund')
  ) WHERE rn = 1
),
runs AS (
  SELECT batch_no, max(max(CASE WHEN trade_date >= DATE '2023-06-30' THEN trade_date END)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM c GROUP BY batch_no
)
SELECT ts_code, trade_date, pre_close, open, high, low, close, change, pct_chg, vol, amount, c.batch_no::INT AS batch_no
FROM c JOIN runs USING (batch_no)
WHERE CASE WHEN before IS NULL THEN trade_date >= DATE '2023-06-30' ELSE trade_date > before END
