-- Gap-free daily closes, missing days filled by linear interpolation.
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
bounds AS (SELECT coin_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY coin_id),
grid AS (
  SELECT b.coin_id, CAST(g.d AS DATE) AS date
  FROM bounds b, LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
),
j AS (
  SELECT g.coin_id, g.date, d.daily_close AS v, CASE WHEN d.daily_close IS NOT NULL THEN g.date END AS kd
  FROM grid g LEFT JOIN daily d ON d.coin_id = g.coin_id AND d.date = g.date
),
e AS (
  SELECT *,
    last_value(kd IGNORE NULLS) OVER w1 AS pd, last_value(v IGNORE NULLS) OVER w1 AS pv,
    first_value(kd IGNORE NULLS) OVER w2 AS nd, first_value(v IGNORE NULLS) OVER w2 AS nv
  FROM j
  WINDOW w1 AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT coin_id, date,
  CASE WHEN v IS NOT NULL THEN v
       WHEN pd IS NOT NULL AND nd IS NOT NULL THEN pv + (nv - pv) * (date - pd) / (nd - pd)
       WHEN pd IS NOT NULL THEN pv END AS daily_close,
  v IS NULL AS filled
FROM e
