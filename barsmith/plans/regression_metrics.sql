-- MAE, RMSE and R^2 per ticker, horizon and run over rows with both values.
SELECT ticker, horizon, run_id, count(*) AS n,
    avg(abs(pred - actual)) AS mae,
    sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
    CASE WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((pred - actual) * (pred - actual)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((pred - actual) * (pred - actual)) / (var_pop(actual) * count(*)) END::DOUBLE AS r2
FROM prediction_log
WHERE pred IS NOT NULL AND actual IS NOT NULL
GROUP BY ticker, horizon, run_id
