-- The last stored row (largest seq) of each daily key.
SELECT ticker, date, open, high, low, "close", adj_close, volume, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) AS rn
    FROM daily_bars
)
WHERE rn = 1
