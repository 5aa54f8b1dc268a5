-- Each usable prediction with its naive baseline.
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
), d1 AS (
    SELECT ticker, date, return_lag1 FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) AS rn FROM f WHERE y_day1 IS NOT NULL) WHERE rn = 1
)
SELECT p.ticker, p.horizon, p.date, p.run_id, p.pred, p.actual,
    CASE WHEN p.horizon = 'short' THEN coalesce(d.return_lag1, 0.0) ELSE 0.0 END::DOUBLE AS baseline
FROM prediction_log p LEFT JOIN d1 d ON p.ticker = d.ticker AND p.date = d.date AND p.horizon = 'short'
WHERE p.pred IS NOT NULL AND p.actual IS NOT NULL
