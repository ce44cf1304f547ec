-- uses: stock_daily_clean
-- Share of current industry members that fell, over stored bars plus feed bars not yet stored.
WITH feed AS (
  SELECT ts_code, trade_date, pct_chg FROM (
    SELECT ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, CASE WHEN isfinite(pct_chg) THEN pct_chg END AS pct_chg,
      row_number() OVER (PARTITION BY ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END ORDER BY arrival_id) AS rn
    FROM stock_feed
  ) WHERE rn = 1 AND trade_date IS NOT NULL
),
bars AS (
  SELECT ts_code, trade_date, pct_chg FROM stock_daily_clean
  UNION ALL
  SELECT f.* FROM feed f WHERE NOT EXISTS (SELECT 1 FROM stock_daily_clean s WHERE s.ts_code = f.ts_code AND s.trade_date = f.trade_date)
),
members AS (SELECT DISTINCT con_code, l1_code FROM industry_members WHERE out_date IS NULL)
SELECT m.l1_code AS industry_code, b.trade_date, count(*) AS n_stocks, count(*) FILTER (WHERE b.pct_chg < 0) / count(*) AS loss_ratio
FROM bars b JOIN members m ON m.con_code = b.ts_code
GROUP BY m.l1_code, b.trade_date
