-- Squared errors of forecasts of monthly price changes from last month's interest.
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
monthly AS (SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(close) AS avg_close FROM prices GROUP BY ALL),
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
linked AS (
  SELECT c.coin_id, s.month, avg(s.interest) AS interest FROM coins c JOIN series s ON s.term = c.search_term WHERE s.geo = 'BR' GROUP BY ALL
),
cases AS (
  SELECT a.coin_id, a.month, ln(a.avg_close / b.avg_close) AS y, i.interest AS x
  FROM monthly a JOIN monthly b ON b.coin_id = a.coin_id AND b.month = a.month - INTERVAL 1 MONTH
  JOIN linked i ON i.coin_id = b.coin_id AND i.month = b.month
  WHERE a.avg_close > 0 AND b.avg_close > 0 AND i.interest IS NOT NULL
),
tested AS (
  SELECT a.coin_id, a.month, a.y, avg(b.y) AS baseline,
    CASE WHEN max(b.x) - min(b.x) > 1e-9 THEN regr_intercept(b.y, b.x) + regr_slope(b.y, b.x) * a.x ELSE avg(b.y) END AS forecast
  FROM cases a JOIN cases b ON b.coin_id = a.coin_id AND b.month < a.month
  GROUP BY a.coin_id, a.month, a.x, a.y HAVING count(*) >= 24
),
errors AS (SELECT coin_id, count(*) AS tested, avg((forecast - y) ** 2) AS mse_interest, avg((baseline - y) ** 2) AS mse_mean FROM tested GROUP BY coin_id)
SELECT *, CASE WHEN mse_mean >= 1e-15 THEN 1 - mse_interest / mse_mean END AS skill FROM errors
