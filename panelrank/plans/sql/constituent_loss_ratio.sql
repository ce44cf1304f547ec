-- uses: stock_daily_clean
-- Share of constituent rows with pct_chg < 0 per ETF and day.
SELECT etf_code, trade_date, count(*) FILTER (WHERE pct_chg < 0) / count(*) AS loss_ratio
FROM stock_daily_clean WHERE etf_code IS NOT NULL
GROUP BY etf_code, trade_date
