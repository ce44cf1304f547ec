-- uses: fund_bars_clean, load_universe
-- Three-year snapshot of listed ETF bars.
SELECT ts_code, trade_date, pre_close, open, high, low, close, change, pct_chg, vol, amount FROM fund_bars_clean
WHERE ts_code IN (SELECT code FROM load_universe WHERE kind = 'fund') AND trade_date BETWEEN DATE '2023-06-30' AND DATE '2026-06-30'
