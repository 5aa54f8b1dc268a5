-- Log return of close on each ticker's clean daily series; undefined values are NULL.
WITH c AS (
    SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
    FROM daily_bars WHERE date IS NOT NULL AND "close" IS NOT NULL
), r AS (SELECT *, "close" / nullif(lag("close") OVER (PARTITION BY ticker ORDER BY date, seq), 0) AS ratio FROM c)
SELECT ticker, date, seq, "close", CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return FROM r
