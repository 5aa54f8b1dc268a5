-- Daily bars with all six value columns present.
SELECT ticker, date, open, high, low, "close", adj_close, volume, seq
FROM daily_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND "close" IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
