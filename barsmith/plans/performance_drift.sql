-- Error of each month's settled forecasts against the months before, for the newest run of each series.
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
), labels AS (
    SELECT ticker, 'short' AS horizon, date, seq, y_day1 AS label FROM f WHERE y_day1 IS NOT NULL
    UNION ALL
    SELECT ticker, 'long', date, seq, y_63 FROM f WHERE y_63 IS NOT NULL
), label AS (
    SELECT ticker, horizon, date, arg_max(label, seq) AS label FROM labels GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (ticker, horizon) ticker, horizon, run_id FROM prediction_log ORDER BY ticker, horizon, scored_at DESC, run_id DESC
), settled AS (
    SELECT p.ticker, p.horizon, p.run_id, p.date,
           CASE WHEN p.pred::VARCHAR NOT IN ('nan', '-nan') THEN p.pred END AS pred,
           coalesce(CASE WHEN p.actual::VARCHAR NOT IN ('nan', '-nan') THEN p.actual END, l.label) AS actual
    FROM prediction_log p JOIN newest USING (ticker, horizon, run_id) LEFT JOIN label l USING (ticker, horizon, date)
), errors AS (
    SELECT ticker, horizon, run_id, date_trunc('month', date)::DATE AS month, abs(pred - actual) AS error
    FROM settled WHERE pred IS NOT NULL AND actual IS NOT NULL
), monthly AS (
    SELECT ticker, horizon, month, run_id, count(*) AS n, avg(error) AS mae,
           (SELECT avg(e.error) FROM errors e WHERE e.ticker = m.ticker AND e.horizon = m.horizon AND e.month < m.month) AS prior_mae
    FROM errors m GROUP BY ALL
)
SELECT ticker, horizon, month, run_id, n, mae, prior_mae, CASE WHEN prior_mae <> 0 THEN mae / prior_mae END AS ratio FROM monthly
