-- Newest scored prediction per ticker and horizon.
SELECT ticker, horizon, date, pred, actual, run_id, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, horizon ORDER BY date DESC, scored_at DESC, run_id DESC) AS rn FROM prediction_log
) WHERE rn = 1
