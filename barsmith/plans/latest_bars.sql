-- Newest ten stored daily bars per ticker.
SELECT ticker, rank, date, open, high, low, "close", volume, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, seq DESC)::INT AS rank FROM daily_bars
)
WHERE rank <= 10
