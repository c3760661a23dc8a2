-- Daily close of each coin and the search interest published by that day.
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
daily AS (SELECT coin_id, date, avg(close) AS daily_close FROM prices GROUP BY ALL),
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
exports AS (SELECT DISTINCT term, export_file, fetched_at FROM search_interest WHERE geo = 'BR'),
known AS (
  SELECT d.*, e.export_file, e.fetched_at, e.term,
    row_number() OVER (PARTITION BY d.coin_id, d.date ORDER BY e.fetched_at DESC NULLS LAST, e.export_file DESC) AS n
  FROM daily d LEFT JOIN coins c ON c.coin_id = d.coin_id
  LEFT JOIN exports e ON e.term = c.search_term AND CAST(e.fetched_at AS DATE) <= d.date
),
months AS (
  SELECT term, export_file, fetched_at, month, avg(interest) AS interest
  FROM (SELECT DISTINCT term, export_file, fetched_at, month, interest FROM clean_interest WHERE geo = 'BR' AND interest IS NOT NULL)
  GROUP BY ALL
),
asked AS (SELECT DISTINCT term, export_file, fetched_at, date_trunc('month', date) AS price_month FROM known WHERE n = 1),
told AS (
  SELECT a.term, a.export_file, a.fetched_at, a.price_month, max(m.month) AS interest_month, max_by(m.interest, m.month) AS interest
  FROM asked a JOIN months m ON m.term = a.term AND m.export_file = a.export_file AND m.fetched_at = a.fetched_at AND m.month < a.price_month
  GROUP BY ALL
)
SELECT k.coin_id, k.date, k.daily_close, k.fetched_at, t.interest_month, t.interest
FROM known k LEFT JOIN told t
  ON t.term = k.term AND t.export_file = k.export_file AND t.fetched_at = k.fetched_at AND t.price_month = date_trunc('month', k.date)
WHERE k.n = 1
