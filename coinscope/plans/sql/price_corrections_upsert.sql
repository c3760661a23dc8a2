-- Latest valid version of each re-sent price line.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_file, line_no, trim(quoted_at)
    ORDER BY ingested_at DESC, close DESC NULLS LAST) AS rn
  FROM daily_prices
),
cur AS (SELECT source_file, line_no, coin_id, quoted_at, close, ingested_at FROM ranked WHERE rn = 1),
p AS (
  SELECT source_file, line_no, coin_id, ingested_at,
    CASE WHEN regexp_full_match(trim(quoted_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          AND try_strptime(substr(trim(quoted_at), 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN TRY_CAST(trim(quoted_at) AS TIMESTAMP) END AS quoted_ts,
    CASE WHEN regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
         THEN TRY_CAST(trim(close) AS DOUBLE) END AS close
  FROM cur
)
SELECT source_file, line_no, coin_id, quoted_ts, close, ingested_at FROM p
WHERE quoted_ts IS NOT NULL AND close IS NOT NULL
