-- Naive-forecast metrics on each ticker's test rows.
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
)
SELECT * FROM base
