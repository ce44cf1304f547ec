-- Latest valid date per stored stock.
SELECT ts_code, max(d) AS watermark FROM (SELECT ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS d FROM stock_daily) WHERE d IS NOT NULL GROUP BY ts_code
