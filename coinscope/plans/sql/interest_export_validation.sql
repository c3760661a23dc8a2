-- Shape checks per export file.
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
per_file AS (
  SELECT export_file, count(*) AS data_lines, count(*) - count(interest) AS bad_tokens, max(interest) AS max_interest
  FROM clean_interest GROUP BY export_file
),
headers AS (
  SELECT export_file, coalesce(bool_or(trim(period) = 'Month'), false) AS has_header
  FROM search_interest GROUP BY export_file
)
SELECT h.export_file, coalesce(p.data_lines, 0) AS data_lines, coalesce(p.bad_tokens, 0) AS bad_tokens,
       p.max_interest, h.has_header,
       h.has_header AND coalesce(p.data_lines, 0) > 0 AND coalesce(p.bad_tokens, 0) = 0
         AND coalesce(p.max_interest = 100, false) AS valid
FROM headers h LEFT JOIN per_file p ON p.export_file = h.export_file
