-- Raw lines delivered more than once, identical in every column.
SELECT source_file, line_no, quoted_at, close, ingested_at, count(*) AS copies
FROM daily_prices
GROUP BY source_file, line_no, coin_id, symbol, coin_name, quoted_at, open, high, low, close, volume, market_cap, currency, ingested_at
HAVING count(*) > 1
