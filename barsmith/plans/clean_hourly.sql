-- Clean intraday bars: the first stored row of each key, kept only when it has a close.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq) AS rn
    FROM intraday_bars
)
SELECT ticker, ts, "interval", open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
FROM ranked
WHERE rn = 1 AND "close" IS NOT NULL
