-- Price index of all coins, weighted by last month's market cap.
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
caps AS (
  SELECT coin_id, month, avg(market_cap) AS cap FROM (
    SELECT DISTINCT coin_id, source_file, quoted_ts, market_cap, CAST(date_trunc('month', date) AS DATE) AS month
    FROM valid WHERE market_cap > 0 AND isfinite(market_cap)
  ) GROUP BY ALL
),
changes AS (
  SELECT a.month, count(*) AS members, sum(c.cap * ln(a.avg_close / b.avg_close)) / sum(c.cap) AS log_change
  FROM monthly a JOIN monthly b ON b.coin_id = a.coin_id AND b.month = a.month - INTERVAL 1 MONTH
  JOIN caps c ON c.coin_id = b.coin_id AND c.month = b.month
  WHERE a.avg_close > 0 AND b.avg_close > 0 GROUP BY a.month
),
grid AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly),
interest AS (SELECT month, avg(interest) AS interest FROM series WHERE term = 'digital coins' AND geo = 'BR' GROUP BY month)
SELECT g.month, coalesce(members, 0) AS members, log_change,
  100 * exp(sum(coalesce(log_change, 0)) OVER (ORDER BY g.month)) AS index_value, i.interest
FROM grid g LEFT JOIN changes c ON c.month = g.month LEFT JOIN interest i ON i.month = g.month
