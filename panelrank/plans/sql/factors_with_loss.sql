-- uses: fund_bars_clean, etf_factor_table, stock_daily_clean, constituent_loss_ratio
-- ETF factors with the loss ratio as a ninth column.
SELECT f.*, l.loss_ratio
FROM etf_factor_table f LEFT JOIN constituent_loss_ratio l ON f.ts_code = l.etf_code AND f.trade_date = l.trade_date
