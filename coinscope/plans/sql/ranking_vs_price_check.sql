-- Snapshot prices against the clean daily close of the same coin and day.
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
l AS (SELECT listing_id, upper(trim(symbol)) AS symbol, lower(trim(coin_name)) AS lname, CAST(snapshot_at AS DATE) AS date, price_usd FROM coin_rankings),
c AS (SELECT coin_id, upper(trim(symbol)) AS symbol, lower(trim(coin_name)) AS cname FROM coins),
m AS (
  SELECT l.listing_id, count(c.coin_id) AS candidates, min(c.coin_id) AS only_id,
         count(*) FILTER (WHERE c.cname = l.lname) AS named, min(c.coin_id) FILTER (WHERE c.cname = l.lname) AS by_name
  FROM l LEFT JOIN c ON c.symbol = l.symbol GROUP BY l.listing_id
),
r AS (
  SELECT listing_id, CASE WHEN candidates = 1 THEN only_id WHEN candidates > 1 AND named = 1 THEN by_name END AS coin_id FROM m
)
SELECT l.listing_id, r.coin_id, l.date, l.price_usd, d.daily_close,
       CASE WHEN d.daily_close > 0 THEN l.price_usd / d.daily_close - 1 END AS rel_diff
FROM l JOIN r ON r.listing_id = l.listing_id JOIN daily d ON d.coin_id = r.coin_id AND d.date = l.date
WHERE r.coin_id IS NOT NULL AND l.price_usd IS NOT NULL
