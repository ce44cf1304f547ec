-- Codes the loads fetch.
SELECT DISTINCT 'fund' AS kind, etf_code AS code FROM industry_etf WHERE etf_code IS NOT NULL AND etf_code NOT IN ('nan', '')
UNION
SELECT DISTINCT 'index' AS kind, ts_code AS code FROM industry_list WHERE ts_code IS NOT NULL
