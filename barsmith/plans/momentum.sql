-- Seven-row momentum of close.
WITH c AS (
    SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
    FROM daily_bars WHERE date IS NOT NULL AND "close" IS NOT NULL
)
SELECT ticker, date, seq, "close", "close" / nullif(lag("close", 7) OVER (PARTITION BY ticker ORDER BY date, seq), 0) - 1 AS mom_7 FROM c
