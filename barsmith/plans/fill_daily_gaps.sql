-- Rolled-up 60m days that the daily table lacks.
WITH rolled AS (
    SELECT ticker,
           (ts AT TIME ZONE 'UTC')::DATE AS date,
           first(open ORDER BY ts, seq) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           first("close" ORDER BY ts DESC, seq DESC) FILTER (WHERE "close" IS NOT NULL) AS "close",
           first(adj_close ORDER BY ts DESC, seq DESC) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM intraday_bars
    WHERE "interval" = '60m'
    GROUP BY ALL
)
SELECT r.* FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d.ticker = r.ticker AND d.date = r.date)
