-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns
-- One row per key with any IC.
SELECT ts_code, trade_date, volatility_ratio_ic, deviation_5d_ic, prev_return_ic, momentum_7d_ic, volume_momentum_7d_ic, momentum_21d_ic, volatility_21d_ic, bias_10d_ic FROM _etf_ic_columns WHERE volatility_ratio_ic IS NOT NULL OR deviation_5d_ic IS NOT NULL OR prev_return_ic IS NOT NULL OR momentum_7d_ic IS NOT NULL OR volume_momentum_7d_ic IS NOT NULL OR momentum_21d_ic IS NOT NULL OR volatility_21d_ic IS NOT NULL OR bias_10d_ic IS NOT NULL
