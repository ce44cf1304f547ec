-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Daily top-10 by score_rank.
SELECT ts_code, trade_date, score_rank, avg_rank, coalesce(avg_rank <= 10, false) AS entry, NOT coalesce(avg_rank <= 10, false) AS exit
FROM (
  SELECT ts_code, trade_date, score_rank,
    CASE WHEN score_rank IS NOT NULL THEN rank() OVER (PARTITION BY trade_date ORDER BY score_rank DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY trade_date, score_rank) - 1) / 2.0 END AS avg_rank
  FROM robust_scores_signals
)
