-- uses: member_etf_map, code_watermarks
-- Per listed stock, the range still to load.
SELECT * FROM (
  SELECT m.con_code AS ts_code, coalesce(w.watermark + 1, DATE '2026-06-30' - 365) AS start_date, DATE '2026-06-30' AS end_date
  FROM member_etf_map m LEFT JOIN code_watermarks w ON w.ts_code = m.con_code
) WHERE start_date <= end_date
