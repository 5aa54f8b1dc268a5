-- Intraday repairs: complete rows only, then the last stored row of each key.
SELECT ticker, ts, "interval", open, high, low, "close", adj_close, volume, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq DESC) AS rn
    FROM intraday_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND "close" IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
)
WHERE rn = 1
