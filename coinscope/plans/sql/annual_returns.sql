-- Year-over-year change of the 1 January price.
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
yearly AS (
  SELECT coin_id, CAST(year(date) AS INTEGER) AS year, avg(close) AS price
  FROM prices WHERE month(date) = 1 AND day(date) = 1 GROUP BY 1, 2
)
SELECT y.coin_id, y.year, y.price, p.price AS prev_price,
       CASE WHEN p.price > 0 THEN y.price / p.price - 1 END AS ret
FROM yearly y LEFT JOIN yearly p ON p.coin_id = y.coin_id AND p.year = y.year - 1
