-- Whole daily history in time order.
SELECT ticker, date, open, high, low, "close", adj_close, volume, seq
FROM daily_bars
ORDER BY ticker, date, seq
