-- Current members of industries with an ETF; smallest ETF wins.
SELECT con_code, min(etf_code) AS etf_code, arg_min(l1_code, (etf_code, l1_code)) AS industry_code
FROM industry_members m JOIN industry_etf e ON m.l1_code = e.sw
WHERE m.out_date IS NULL AND e.etf_code IS NOT NULL AND e.etf_code NOT IN ('nan', '')
GROUP BY con_code
