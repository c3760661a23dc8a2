-- Clean price history and interest linkage per catalogued coin.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(quoted_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          AND try_strptime(substr(trim(quoted_at), 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN TRY_CAST(trim(quoted_at) AS TIMESTAMP) END AS quoted_ts,
    CASE WHEN regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
         THEN TRY_CAST(trim(close) AS DOUBLE) END AS close_value
  FROM daily_prices
),
valid AS (
  SELECT *, CAST(quoted_ts AS DATE) AS date FROM parsed
  WHERE quoted_ts IS NOT NULL AND close_value IS NOT NULL
),
prices AS (
  SELECT DISTINCT coin_id, quoted_ts, close_value AS close, CAST(quoted_ts AS DATE) AS date FROM valid
),
clean_interest AS (
  SELECT export_file, term, geo, CAST(strptime(trim(period), '%Y-%m') AS DATE) AS month,
    CASE WHEN trim(token) = '<1' THEN 0.0
         WHEN regexp_full_match(trim(token), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(token) AS DOUBLE))
         THEN TRY_CAST(trim(token) AS DOUBLE) END AS interest,
    fetched_at
  FROM search_interest
  WHERE regexp_full_match(trim(period), '[0-9]{4}-(0[1-9]|1[0-2])')
),
files AS (SELECT coin_id, count(DISTINCT source_file) AS files FROM valid GROUP BY coin_id),
clean AS (SELECT coin_id, count(*) AS clean_rows, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY coin_id),
terms AS (SELECT DISTINCT term FROM clean_interest)
SELECT c.coin_id, c.symbol, coalesce(f.files, 0) AS files, coalesce(k.clean_rows, 0) AS clean_rows,
       k.first_date, k.last_date,
       c.search_term IS NOT NULL AND c.search_term IN (SELECT term FROM terms) AS has_interest
FROM coins c LEFT JOIN files f ON f.coin_id = c.coin_id LEFT JOIN clean k ON k.coin_id = c.coin_id
