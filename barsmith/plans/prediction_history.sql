-- Newest 200 scored rows per ticker, horizon and run.
SELECT ticker, horizon, run_id, rank, date, actual, pred FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, horizon, run_id ORDER BY date DESC)::INT AS rank FROM prediction_log
) WHERE rank <= 200
