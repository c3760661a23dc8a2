-- Every ticker and alias to catalogued coins, with ambiguity flags.
WITH k AS (
  SELECT coin_id, upper(trim(symbol)) AS lookup_key, 0 AS from_alias FROM coins
  UNION ALL
  SELECT coin_id, upper(trim(a)) AS lookup_key, 1 AS from_alias FROM (SELECT coin_id, unnest(aliases) AS a FROM coins)
),
kk AS (
  SELECT lookup_key, coin_id, min(from_alias) AS from_alias FROM k
  WHERE lookup_key IS NOT NULL AND lookup_key <> '' GROUP BY ALL
),
n AS (SELECT lookup_key, count(*) AS coins FROM kk GROUP BY lookup_key)
SELECT kk.lookup_key, kk.coin_id, CASE WHEN from_alias = 0 THEN 'symbol' ELSE 'alias' END AS source, n.coins, n.coins > 1 AS ambiguous
FROM kk JOIN n USING (lookup_key)
