-- Intraday bars dated after the ticker's last daily bar, or all of them without daily bars.
WITH last AS (SELECT ticker, max(date) AS last_date FROM daily_bars GROUP BY ticker)
SELECT i.ticker, i.ts, i."interval", i.open, i.high, i.low, i."close", i.adj_close, i.volume, i.seq
FROM intraday_bars i LEFT JOIN last l ON i.ticker = l.ticker
WHERE l.last_date IS NULL OR (i.ts AT TIME ZONE 'UTC')::DATE > l.last_date
