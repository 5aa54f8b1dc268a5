-- Rows missing an open or a close (or a time), per ticker, in both tables.
SELECT ticker, 'hourly_null_prices' AS name, 'error' AS level,
       count(*) FILTER (WHERE open IS NULL OR "close" IS NULL OR ts IS NULL) AS value
FROM intraday_bars GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_missing_prices', 'error', count(*) FILTER (WHERE open IS NULL OR "close" IS NULL)
FROM daily_bars GROUP BY ticker
