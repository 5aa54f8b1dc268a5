-- Newest ten stored intraday bars per ticker and interval.
SELECT ticker, "interval", rank, ts, open, high, low, "close", volume, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts DESC, seq DESC)::INT AS rank FROM intraday_bars
)
WHERE rank <= 10
