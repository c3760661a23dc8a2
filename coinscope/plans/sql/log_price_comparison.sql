-- Log10 growth since each coin's first positive daily close.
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
daily AS (
  SELECT coin_id, date, avg(close) AS daily_close, max(close) AS day_high, min(close) AS day_low
  FROM prices GROUP BY coin_id, date
),
base AS (SELECT coin_id, min(date) AS base_date FROM daily WHERE daily_close > 0 GROUP BY coin_id),
logs AS (
  SELECT d.coin_id, d.date, d.daily_close, CASE WHEN d.daily_close > 0 THEN log10(d.daily_close) END AS log10_close, b.base_date
  FROM daily d LEFT JOIN base b ON b.coin_id = d.coin_id
)
SELECT l.coin_id, c.symbol, l.date, l.daily_close, l.log10_close,
       CASE WHEN l.date >= l.base_date THEN l.log10_close - bl.log10_close END AS log10_growth
FROM logs l
LEFT JOIN logs bl ON bl.coin_id = l.coin_id AND bl.date = l.base_date
LEFT JOIN coins c ON c.coin_id = l.coin_id
