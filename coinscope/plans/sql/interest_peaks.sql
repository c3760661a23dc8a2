-- Months where each current interest line reaches its peak.
WITH clean_interest AS (
  SELECT export_file, term, geo, CAST(strptime(trim(period), '%Y-%m') AS DATE) AS month,
    CASE WHEN trim(token) = '<1' THEN 0.0
         WHEN regexp_full_match(trim(token), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(token) AS DOUBLE))
         THEN TRY_CAST(trim(token) AS DOUBLE) END AS interest,
    fetched_at
  FROM search_interest
  WHERE regexp_full_match(trim(period), '[0-9]{4}-(0[1-9]|1[0-2])')
),
chosen AS (
  SELECT term, geo, export_file, fetched_at FROM (
    SELECT term, geo, export_file, fetched_at,
           row_number() OVER (PARTITION BY term, geo ORDER BY fetched_at DESC, export_file DESC) AS rn
    FROM (SELECT DISTINCT term, geo, export_file, fetched_at FROM search_interest)
  ) WHERE rn = 1
),
series AS (
  SELECT DISTINCT c.term, c.geo, c.month, c.interest
  FROM clean_interest c JOIN chosen k
    ON c.term = k.term AND c.geo = k.geo AND c.export_file = k.export_file AND c.fetched_at = k.fetched_at
),
peaks AS (SELECT term, geo, max(interest) AS peak FROM series GROUP BY term, geo)
SELECT DISTINCT s.term, s.geo, s.month, p.peak
FROM series s JOIN peaks p ON p.term = s.term AND p.geo = s.geo AND s.interest = p.peak
