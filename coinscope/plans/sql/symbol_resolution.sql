-- Listings matched to catalogued coins by symbol, ties settled by name.
WITH l AS (SELECT listing_id, upper(trim(symbol)) AS symbol, lower(trim(coin_name)) AS lname FROM coin_rankings),
c AS (SELECT coin_id, upper(trim(symbol)) AS symbol, lower(trim(coin_name)) AS cname FROM coins),
m AS (
  SELECT l.listing_id, l.symbol, count(c.coin_id) AS candidates, min(c.coin_id) AS only_id,
         count(*) FILTER (WHERE c.cname = l.lname) AS named,
         min(c.coin_id) FILTER (WHERE c.cname = l.lname) AS by_name
  FROM l LEFT JOIN c ON c.symbol = l.symbol GROUP BY l.listing_id, l.symbol
)
SELECT listing_id, symbol, candidates,
  CASE WHEN candidates = 1 THEN only_id WHEN candidates > 1 AND named = 1 THEN by_name END AS coin_id,
  CASE WHEN candidates = 0 THEN 'unknown' WHEN candidates = 1 THEN 'unique' WHEN named = 1 THEN 'by_name' ELSE 'ambiguous' END AS status
FROM m
