-- File closes more than 20% away from the coin-day consensus.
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
file_day AS (
  SELECT coin_id, date, source_file, avg(c) AS file_close FROM (
    SELECT DISTINCT coin_id, date, source_file, quoted_ts, close_value AS c FROM valid
  ) GROUP BY ALL
),
cons AS (
  SELECT coin_id, date, count(*) AS files, CAST(quantile_cont(file_close, 0.5) AS DOUBLE) AS consensus_close
  FROM file_day GROUP BY coin_id, date
)
SELECT f.coin_id, f.date, f.source_file, f.file_close, c.consensus_close,
       f.file_close / c.consensus_close - 1 AS deviation
FROM file_day f JOIN cons c ON c.coin_id = f.coin_id AND c.date = f.date
WHERE c.files >= 3 AND c.consensus_close > 0 AND abs(f.file_close / c.consensus_close - 1) > 0.2
