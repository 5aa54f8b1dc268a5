-- Shared axis range and MAE of actual against predicted per ticker, horizon and run.
SELECT ticker, horizon, run_id, count(*) AS n,
    least(min(actual), min(pred)) AS axis_min,
    greatest(max(actual), max(pred)) AS axis_max,
    avg(abs(pred - actual)) AS mae
FROM prediction_log
WHERE pred IS NOT NULL AND actual IS NOT NULL
GROUP BY ticker, horizon, run_id
