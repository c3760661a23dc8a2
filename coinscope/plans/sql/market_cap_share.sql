-- Each listing's share of its snapshot's total market cap.
WITH p AS (
  SELECT listing_id, board, snapshot_at, CASE WHEN regexp_full_match(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)')
     THEN CAST(regexp_extract(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 1) AS DOUBLE)
          * CASE regexp_extract(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 3)
              WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 WHEN 'T' THEN 1e12 ELSE 1.0 END END AS market_cap_usd FROM coin_rankings
),
t AS (SELECT board, snapshot_at, sum(market_cap_usd) AS total_cap FROM p GROUP BY ALL)
SELECT p.listing_id, p.board, p.snapshot_at, p.market_cap_usd, t.total_cap,
       CASE WHEN p.market_cap_usd IS NOT NULL AND t.total_cap <> 0 THEN p.market_cap_usd / t.total_cap END AS cap_share
FROM p LEFT JOIN t ON t.board = p.board AND t.snapshot_at = p.snapshot_at
