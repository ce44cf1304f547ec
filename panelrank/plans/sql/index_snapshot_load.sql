-- uses: index_bars_clean, load_universe
-- Three-year snapshot of listed index bars.
SELECT ts_code, trade_date, name, open, low, high, close, change, pct_change, vol, amount, pe, pb, float_mv, total_mv FROM index_bars_clean
WHERE ts_code IN (SELECT code FROM load_universe WHERE kind = 'index') AND trade_date BETWEEN DATE '2023-06-30' AND DATE '2026-06-30'
