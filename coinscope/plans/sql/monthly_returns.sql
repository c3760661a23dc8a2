-- Month-over-month change of the mean close; gaps are not bridged.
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
returns AS (
  SELECT m.coin_id, m.month, m.avg_close, p.avg_close AS prev_close,
         CASE WHEN p.avg_close > 0 THEN m.avg_close / p.avg_close - 1 END AS ret
  FROM monthly m LEFT JOIN monthly p
    ON p.coin_id = m.coin_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT coin_id, month, avg_close, prev_close, ret FROM returns
