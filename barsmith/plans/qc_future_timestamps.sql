-- Intraday rows stamped more than five minutes after 2025-01-01 00:00 UTC, per ticker.
SELECT ticker, 'hourly_future_timestamps' AS name, 'warn' AS level,
       count(*) FILTER (WHERE ts > TIMESTAMPTZ '2025-01-01 00:05:00+00') AS value
FROM intraday_bars GROUP BY ticker
