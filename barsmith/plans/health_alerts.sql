-- The health report's alerts, one row per ticker and alert.
WITH c AS (
    SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
    FROM daily_bars WHERE date IS NOT NULL AND "close" IS NOT NULL
), f1 AS (
    SELECT *,
        "close" / nullif(lag("close") OVER w, 0) - 1 AS "return",
        CASE WHEN "close" / nullif(lag("close") OVER w, 0) > 0 THEN ln("close" / nullif(lag("close") OVER w, 0)) END AS log_return,
        avg("close") OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
        avg("close") OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS sma_21,
        "close" / nullif(lag("close", 7) OVER w, 0) - 1 AS mom_7,
        lead("close", 1) OVER w / nullif("close", 0) - 1 AS y_day1,
        lead("close", 63) OVER w / nullif("close", 0) - 1 AS y_63
    FROM c
    WINDOW w AS (PARTITION BY ticker ORDER BY date, seq)
), f AS (
    SELECT *,
        CASE WHEN count(log_return) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) >= 7
             THEN stddev_pop(log_return) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS vol_14,
        lag("return", 1) OVER w AS return_lag1,
        lag("return", 2) OVER w AS return_lag2,
        lag("return", 3) OVER w AS return_lag3,
        lag("return", 4) OVER w AS return_lag4,
        lag("return", 5) OVER w AS return_lag5
    FROM f1
    WINDOW w AS (PARTITION BY ticker ORDER BY date, seq)
), ds AS (
    SELECT 'short' AS horizon, ticker, date, seq, "close", "return", y_day1 AS label, return_lag1, return_lag2, return_lag3, return_lag4, return_lag5, sma_7, sma_21, mom_7, vol_14, volume FROM f WHERE y_day1 IS NOT NULL
    UNION ALL
    SELECT 'long', ticker, date, seq, "close", "return", y_63, return_lag1, return_lag2, return_lag3, return_lag4, return_lag5, sma_7, sma_21, mom_7, vol_14, volume FROM f WHERE y_63 IS NOT NULL
), tr AS (
    SELECT horizon, ticker, date, seq, return_lag1, return_lag2, return_lag3, return_lag4, return_lag5,
           sma_7, sma_21, mom_7, vol_14, volume::DOUBLE AS volume, label
    FROM ds
    WHERE date IS NOT NULL AND return_lag1 IS NOT NULL AND return_lag2 IS NOT NULL AND return_lag3 IS NOT NULL
      AND return_lag4 IS NOT NULL AND return_lag5 IS NOT NULL AND sma_7 IS NOT NULL AND sma_21 IS NOT NULL
      AND mom_7 IS NOT NULL AND vol_14 IS NOT NULL AND volume IS NOT NULL AND label IS NOT NULL
), sp AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY horizon, ticker ORDER BY date, seq)
                  <= floor(count(*) OVER (PARTITION BY horizon, ticker) * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
    FROM tr
), test AS (
    SELECT *, CASE WHEN horizon = 'short' THEN return_lag1 ELSE 0.0::DOUBLE END AS b FROM sp WHERE split = 'test'
), base AS (
    SELECT ticker, horizon, count(*) AS rows_test,
        avg(abs(b - label)) AS baseline_mae,
        sqrt(avg((b - label) * (b - label))) AS baseline_rmse,
        CASE WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum((b - label) * (b - label)) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum((b - label) * (b - label)) / (var_pop(label) * count(*)) END::DOUBLE AS baseline_r2
    FROM test GROUP BY ticker, horizon
), totals AS (
    SELECT ticker, horizon, count(*) AS rows_total FROM ds GROUP BY ticker, horizon
), present AS (
    SELECT t.ticker, t.horizon,
        EXISTS (SELECT 1 FROM model_runs m WHERE m.horizon = t.horizon AND (m.ticker = t.ticker OR m.ticker IS NULL)) AS model_present
    FROM totals t
), runs AS (
    SELECT ticker, horizon, run_id FROM (
        SELECT ticker, horizon, run_id, row_number() OVER (PARTITION BY ticker, horizon ORDER BY scored_at DESC, run_id DESC) AS rn
        FROM prediction_log)
    WHERE rn = 1
), model AS (
    SELECT p.ticker, p.horizon,
        avg(abs(p.pred - p.actual)) AS model_mae,
        sqrt(avg((p.pred - p.actual) * (p.pred - p.actual))) AS model_rmse,
        CASE WHEN var_pop(p.actual) * count(*) = 0 THEN CASE WHEN sum((p.pred - p.actual) * (p.pred - p.actual)) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum((p.pred - p.actual) * (p.pred - p.actual)) / (var_pop(p.actual) * count(*)) END::DOUBLE AS model_r2
    FROM prediction_log p JOIN runs r ON p.ticker = r.ticker AND p.horizon = r.horizon AND p.run_id = r.run_id
    WHERE p.pred IS NOT NULL AND p.actual IS NOT NULL
    GROUP BY p.ticker, p.horizon
), summary AS (
    SELECT t.ticker, t.horizon, t.rows_total, coalesce(b.rows_test, 0) AS rows_test, pr.model_present,
        b.baseline_mae, b.baseline_rmse, b.baseline_r2,
        CASE WHEN pr.model_present THEN m.model_mae END AS model_mae,
        CASE WHEN pr.model_present THEN m.model_rmse END AS model_rmse,
        CASE WHEN pr.model_present THEN m.model_r2 END AS model_r2
    FROM totals t
    JOIN present pr ON pr.ticker = t.ticker AND pr.horizon = t.horizon
    LEFT JOIN base b ON b.ticker = t.ticker AND b.horizon = t.horizon
    LEFT JOIN model m ON m.ticker = t.ticker AND m.horizon = t.horizon
), q AS (
    SELECT t.ticker, count(f.ticker) AS n, count(f.return_lag1) AS complete, max(f.date) AS latest_date
    FROM (SELECT DISTINCT ticker FROM daily_bars) t LEFT JOIN f ON f.ticker = t.ticker GROUP BY t.ticker
), qs AS (
    SELECT ticker, floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - latest_date::TIMESTAMPTZ) / 86400000000)::INT AS age_days,
        CASE WHEN n > 0 THEN 100.0::DOUBLE * complete / n END AS completeness FROM q
), quality AS (
    SELECT ticker, age_days,
        coalesce(0.7::DOUBLE * completeness + CASE WHEN age_days <= 1 THEN 30.0 ELSE greatest(0.0, 30.0 - 5.0 * age_days) END, 0.0)::DOUBLE AS dq
    FROM qs
), perf AS (
    SELECT t.ticker, coalesce(greatest(0.0, least(100.0, (s.model_r2 + 1) * 50.0)), 0.0)::DOUBLE AS ps
    FROM (SELECT DISTINCT ticker FROM daily_bars) t LEFT JOIN summary s ON s.ticker = t.ticker AND s.horizon = 'short'
), short_model AS (
    SELECT t.ticker,
        (SELECT max(trained_at) FROM model_runs r WHERE r.horizon = 'short' AND (r.ticker = t.ticker OR r.ticker IS NULL)) AS trained_at
    FROM (SELECT DISTINCT ticker FROM daily_bars) t
), h AS (
    SELECT quality.ticker, quality.dq, perf.ps, quality.age_days AS feature_age, short_model.trained_at IS NULL AS missing,
        floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - short_model.trained_at) / 86400000000)::INT AS model_age
    FROM quality JOIN perf ON perf.ticker = quality.ticker JOIN short_model ON short_model.ticker = quality.ticker
), report AS (
    SELECT ticker, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS timestamp,
        (NOT missing AND model_age <= 7) AS models_available,
        (feature_age IS NULL OR feature_age > 1) AS features_stale,
        dq AS data_quality_score, ps AS performance_score,
        list_sort(list_filter([
            CASE WHEN missing THEN {'severity': 'critical', 'message': 'model_missing'} END,
            CASE WHEN NOT missing AND model_age > 7 THEN {'severity': 'warning', 'message': 'model_stale'} END,
            CASE WHEN feature_age IS NULL OR feature_age > 1 THEN {'severity': 'warning', 'message': 'features_stale'} END,
            CASE WHEN ps < 20 THEN {'severity': 'critical', 'message': 'performance_degraded'} END,
            CASE WHEN dq < 50 THEN {'severity': 'warning', 'message': 'low_data_quality'} END
        ], lambda x: x IS NOT NULL)) AS alerts
    FROM h
)
SELECT ticker, a.severity, a.message FROM (SELECT ticker, unnest(alerts) AS a FROM report)
