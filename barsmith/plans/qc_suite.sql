-- Every quality check over the whole stored tables, as of 2025-01-01 00:00 UTC.
WITH ik AS (SELECT ticker, ts, "interval", count(*) AS n FROM intraday_bars GROUP BY ALL),
     dk AS (SELECT ticker, date, count(*) AS n FROM daily_bars GROUP BY ALL)
SELECT ticker, 'hourly_duplicate_keys' AS name, 'error' AS level, count(*) FILTER (WHERE n > 1) AS value FROM ik GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_null_prices', 'error', count(*) FILTER (WHERE open IS NULL OR "close" IS NULL OR ts IS NULL) FROM intraday_bars GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_future_timestamps', 'warn', count(*) FILTER (WHERE ts > TIMESTAMPTZ '2025-01-01 00:05:00+00') FROM intraday_bars GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_duplicate_dates', 'error', count(*) FILTER (WHERE n > 1) FROM dk GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_missing_prices', 'error', count(*) FILTER (WHERE open IS NULL OR "close" IS NULL) FROM daily_bars GROUP BY ticker
