-- The quality checks counting only rows on or after 2024-12-19 (as of 2024-12-20 22:00 UTC, one day back).
WITH i AS (SELECT *, (ts AT TIME ZONE 'UTC')::DATE >= DATE '2024-12-19' AS in_scope FROM intraday_bars),
     d AS (SELECT *, date >= DATE '2024-12-19' AS in_scope FROM daily_bars),
     ik AS (SELECT ticker, ts, "interval", count(*) FILTER (WHERE in_scope) AS n FROM i GROUP BY ALL),
     dk AS (SELECT ticker, date, count(*) FILTER (WHERE in_scope) AS n FROM d GROUP BY ALL)
SELECT ticker, 'hourly_duplicate_keys' AS name, 'error' AS level, count(*) FILTER (WHERE n > 1) AS value FROM ik GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_null_prices', 'error', count(*) FILTER (WHERE in_scope AND (open IS NULL OR "close" IS NULL OR ts IS NULL)) FROM i GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_future_timestamps', 'warn', count(*) FILTER (WHERE in_scope AND ts > TIMESTAMPTZ '2024-12-20 22:05:00+00') FROM i GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_duplicate_dates', 'error', count(*) FILTER (WHERE n > 1) FROM dk GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_missing_prices', 'error', count(*) FILTER (WHERE in_scope AND (open IS NULL OR "close" IS NULL)) FROM d GROUP BY ticker
