-- Scored predictions as they must read back from the CSV files.
SELECT ticker, horizon, run_id, date, pred, actual FROM prediction_log
