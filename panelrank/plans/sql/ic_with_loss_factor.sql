-- uses: fund_bars_clean, etf_factor_table, stock_daily_clean, constituent_loss_ratio, factors_with_loss, _loss_ic_columns
-- Long IC table over nine factors.
SELECT ts_code, trade_date, 'volatility_ratio' AS factor, volatility_ratio_ic AS ts_ic FROM _loss_ic_columns WHERE volatility_ratio_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'deviation_5d' AS factor, deviation_5d_ic AS ts_ic FROM _loss_ic_columns WHERE deviation_5d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'prev_return' AS factor, prev_return_ic AS ts_ic FROM _loss_ic_columns WHERE prev_return_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'momentum_7d' AS factor, momentum_7d_ic AS ts_ic FROM _loss_ic_columns WHERE momentum_7d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'volume_momentum_7d' AS factor, volume_momentum_7d_ic AS ts_ic FROM _loss_ic_columns WHERE volume_momentum_7d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'momentum_21d' AS factor, momentum_21d_ic AS ts_ic FROM _loss_ic_columns WHERE momentum_21d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'volatility_21d' AS factor, volatility_21d_ic AS ts_ic FROM _loss_ic_columns WHERE volatility_21d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'bias_10d' AS factor, bias_10d_ic AS ts_ic FROM _loss_ic_columns WHERE bias_10d_ic IS NOT NULL
UNION ALL
SELECT ts_code, trade_date, 'loss_ratio' AS factor, loss_ratio_ic AS ts_ic FROM _loss_ic_columns WHERE loss_ratio_ic IS NOT NULL
