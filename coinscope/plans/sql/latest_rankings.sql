-- The most recent snapshot of every board.
SELECT listing_id, board, snapshot_at, rank, coin_name, symbol, price_usd
FROM coin_rankings r
WHERE snapshot_at = (SELECT max(snapshot_at) FROM coin_rankings x WHERE x.board = r.board)
ORDER BY board, rank
