-- uses: fund_bars_clean, etf_factor_table, _etf_ic_columns, daily_composite_scores, robust_scores_signals
-- Equal-width histogram with floor(sqrt(n)) bins.
WITH st AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, greatest(floor(sqrt(count(v)))::BIGINT, 1) AS k FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL)),
p AS (SELECT st.*, (hi - lo) / k AS w FROM st WHERE n > 0),
b AS (
  SELECT CASE WHEN p.w = 0 THEN 0 ELSE least(greatest(floor((s.v - p.lo) / p.w)::BIGINT, 0), p.k - 1) END AS b0, s.v, p.*
  FROM (SELECT etf_score + 0.0 AS v FROM robust_scores_signals WHERE etf_score IS NOT NULL) s, p
),
b2 AS (SELECT *, CASE WHEN v < lo + b0 * w THEN b0 - 1 ELSE b0 END AS b1 FROM b),
b3 AS (SELECT CASE WHEN b1 < k - 1 AND v >= lo + (b1 + 1) * w THEN b1 + 1 ELSE b1 END AS bin FROM b2)
SELECT g.i::INT AS bin, lo + g.i * w AS bin_lo, CASE WHEN g.i = k - 1 THEN hi ELSE lo + (g.i + 1) * w END AS bin_hi,
  (SELECT count(*) FROM b3 WHERE b3.bin = g.i) AS count
FROM p, range(0, (SELECT k FROM p)) g(i)
