-- Rank on the board's previous snapshot and the change since.
WITH rows AS (SELECT listing_id, board, snapshot_at, upper(trim(symbol)) AS symbol, rank FROM coin_rankings),
snaps AS (
  SELECT board, snapshot_at, lag(snapshot_at) OVER (PARTITION BY board ORDER BY snapshot_at) AS prev_at
  FROM (SELECT DISTINCT board, snapshot_at FROM rows)
),
best AS (SELECT board, symbol, snapshot_at, min(rank) AS r FROM rows GROUP BY ALL)
SELECT x.listing_id, x.board, x.snapshot_at, x.symbol, x.rank, b.r AS prev_rank, CAST(b.r - x.rank AS INTEGER) AS rank_change
FROM rows x JOIN snaps s ON s.board = x.board AND s.snapshot_at = x.snapshot_at
LEFT JOIN best b ON b.board = x.board AND b.symbol = x.symbol AND b.snapshot_at = s.prev_at
