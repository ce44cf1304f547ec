-- Stored stock bars, one row per key: present etf_code first, then more present values, then smallest values.
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, etf_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                               ORDER BY etf_code IS NULL, ((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (pre_close IS NOT NULL)::INT + (change IS NOT NULL)::INT + (pct_chg IS NOT NULL)::INT + (vol IS NOT NULL)::INT + (amount IS NOT NULL)::INT + (etf_code IS NOT NULL)::INT) DESC, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, pre_close ASC NULLS LAST, change ASC NULLS LAST, pct_chg ASC NULLS LAST, vol ASC NULLS LAST, amount ASC NULLS LAST, etf_code ASC NULLS LAST) AS rn
  FROM (SELECT ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS trade_date, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, CASE WHEN isfinite(pre_close) THEN pre_close END AS pre_close, CASE WHEN isfinite(change) THEN change END AS change, CASE WHEN isfinite(pct_chg) THEN pct_chg END AS pct_chg, CASE WHEN isfinite(vol) THEN vol END AS vol, CASE WHEN isfinite(amount) THEN amount END AS amount, etf_code FROM stock_daily)
  WHERE trade_date IS NOT NULL
) WHERE rn = 1
