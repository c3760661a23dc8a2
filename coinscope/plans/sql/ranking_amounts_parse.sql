-- Text amounts of ranking snapshots as numbers.
SELECT listing_id, board, snapshot_at, rank, upper(trim(symbol)) AS symbol, price_usd,
  CASE WHEN regexp_full_match(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)')
     THEN CAST(regexp_extract(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 1) AS DOUBLE)
          * CASE regexp_extract(trim(market_cap), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 3)
              WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 WHEN 'T' THEN 1e12 ELSE 1.0 END END AS market_cap_usd,
  CASE WHEN regexp_full_match(trim(vol_24h), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)')
     THEN CAST(regexp_extract(trim(vol_24h), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 1) AS DOUBLE)
          * CASE regexp_extract(trim(vol_24h), '\$([0-9]+(\.[0-9]+)?)([KMBT]?)', 3)
              WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 WHEN 'T' THEN 1e12 ELSE 1.0 END END AS vol_24h_usd,
  CASE WHEN regexp_full_match(trim(total_vol), '([+-]?[0-9]+(\.[0-9]+)?)%')
     THEN CAST(regexp_extract(trim(total_vol), '([+-]?[0-9]+(\.[0-9]+)?)%', 1) AS DOUBLE) / 100.0 END AS total_vol_share,
  CASE WHEN regexp_full_match(trim(chg_24h), '([+-]?[0-9]+(\.[0-9]+)?)%')
     THEN CAST(regexp_extract(trim(chg_24h), '([+-]?[0-9]+(\.[0-9]+)?)%', 1) AS DOUBLE) / 100.0 END AS chg_24h,
  CASE WHEN regexp_full_match(trim(chg_7d), '([+-]?[0-9]+(\.[0-9]+)?)%')
     THEN CAST(regexp_extract(trim(chg_7d), '([+-]?[0-9]+(\.[0-9]+)?)%', 1) AS DOUBLE) / 100.0 END AS chg_7d
FROM coin_rankings
