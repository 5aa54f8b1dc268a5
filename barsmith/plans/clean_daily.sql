-- Clean daily bars: rows with a date and a close, adjusted close filled from close.
SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
FROM daily_bars
WHERE date IS NOT NULL AND "close" IS NOT NULL
