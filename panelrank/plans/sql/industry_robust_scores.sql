-- uses: index_bars_clean, index_factor_table, _index_ic_columns, _index_daily_scores
-- Robust scores of the industry indices.

SELECT ts_code, trade_date, etf_score,
  CASE WHEN nv = nt AND mad <> 0 THEN (c - med) / (1.4826::DOUBLE * mad) END AS robust_z,
  (ar / nc - 0.5) * 2 AS score_rank,
  CASE WHEN nv = nt AND mad <> 0 AND (c - med) / (1.4826::DOUBLE * mad) >= 0.8 AND (ar / nc - 0.5) * 2 >= 0.8 THEN 1
       WHEN nv = nt AND mad <> 0 AND (c - med) / (1.4826::DOUBLE * mad) <= -0.8 AND (ar / nc - 0.5) * 2 <= -0.8 THEN 0
       ELSE 0 END AS signal
FROM (
  SELECT *, CASE WHEN c IS NOT NULL THEN rank() OVER (PARTITION BY trade_date ORDER BY c ASC NULLS LAST)
                 + (count(*) OVER (PARTITION BY trade_date, c) - 1) / 2.0 END AS ar,
         count(c) OVER (PARTITION BY trade_date) AS nc
  FROM (
    SELECT *, median(abs(c - med)) OVER (PARTITION BY trade_date) AS mad
    FROM (
      SELECT *, median(c) OVER (PARTITION BY trade_date) AS med
      FROM (
        SELECT *, CASE WHEN etf_score IS NOT NULL THEN least(greatest(etf_score, lo), hi) END AS c
        FROM (
          SELECT *, quantile_cont(etf_score, 0.01) OVER d AS lo, quantile_cont(etf_score, 0.99) OVER d AS hi,
                 count(etf_score) OVER d AS nv, count(*) OVER d AS nt
          FROM _index_daily_scores WINDOW d AS (PARTITION BY trade_date)
        )
      )
    )
  )
)
