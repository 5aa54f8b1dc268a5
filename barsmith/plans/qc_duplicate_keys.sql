-- Keys stored more than once, per ticker, in both tables.
WITH ik AS (SELECT ticker, ts, "interval", count(*) AS n FROM intraday_bars GROUP BY ALL),
     dk AS (SELECT ticker, date, count(*) AS n FROM daily_bars GROUP BY ALL)
SELECT ticker, 'hourly_duplicate_keys' AS name, 'error' AS level, count(*) FILTER (WHERE n > 1) AS value FROM ik GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_duplicate_dates', 'error', count(*) FILTER (WHERE n > 1) FROM dk GROUP BY ticker
