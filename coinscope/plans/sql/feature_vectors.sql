-- Joined coin-months with both features present.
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
monthly AS (
  SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(close) AS avg_close, count(*) AS closes
  FROM prices GROUP BY 1, 2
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
joined AS (
  SELECT m.coin_id, co.symbol, m.month, m.avg_close, s.interest
  FROM monthly m
  JOIN coins co ON co.coin_id = m.coin_id
  JOIN series s ON s.term = co.search_term AND s.geo = 'BR' AND s.month = m.month
  WHERE co.search_term IS NOT NULL
)
SELECT coin_id, month, avg_close AS f_price, interest AS f_interest
FROM joined WHERE avg_close IS NOT NULL AND interest IS NOT NULL
