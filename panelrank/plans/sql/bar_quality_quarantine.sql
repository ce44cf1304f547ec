-- Failing landed rows with their reason.
SELECT 'fund_bars' AS source, arrival_id, 'bad_date' AS reason, ts_code, trade_date FROM fund_bars WHERE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) IS NULL
UNION ALL SELECT 'fund_bars', arrival_id, 'missing_close', ts_code, trade_date FROM fund_bars WHERE NOT coalesce(isfinite(close), false)
UNION ALL SELECT 'fund_bars', arrival_id, 'bad_range', ts_code, trade_date FROM fund_bars WHERE isfinite(high) AND isfinite(low) AND high < low
UNION ALL
SELECT 'index_bars' AS source, arrival_id, 'bad_date' AS reason, ts_code, trade_date FROM index_bars WHERE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) IS NULL
UNION ALL SELECT 'index_bars', arrival_id, 'missing_close', ts_code, trade_date FROM index_bars WHERE NOT coalesce(isfinite(close), false)
UNION ALL SELECT 'index_bars', arrival_id, 'bad_range', ts_code, trade_date FROM index_bars WHERE isfinite(high) AND isfinite(low) AND high < low
UNION ALL
SELECT 'stock_feed' AS source, arrival_id, 'bad_date' AS reason, ts_code, trade_date FROM stock_feed WHERE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END) IS NULL
UNION ALL SELECT 'stock_feed', arrival_id, 'missing_close', ts_code, trade_date FROM stock_feed WHERE NOT coalesce(isfinite(close), false)
UNION ALL SELECT 'stock_feed', arrival_id, 'bad_range', ts_code, trade_date FROM stock_feed WHERE isfinite(high) AND isfinite(low) AND high < low
