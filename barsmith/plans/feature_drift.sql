-- Distance between the distributions of training and later values of each model input.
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
), full_rows AS (
    SELECT ticker, date, seq, y_day1, return_lag1::DOUBLE AS return_lag1, return_lag2::DOUBLE AS return_lag2, return_lag3::DOUBLE AS return_lag3, return_lag4::DOUBLE AS return_lag4, return_lag5::DOUBLE AS return_lag5, sma_7::DOUBLE AS sma_7, sma_21::DOUBLE AS sma_21, mom_7::DOUBLE AS mom_7, vol_14::DOUBLE AS vol_14, volume::DOUBLE AS volume
    FROM f WHERE return_lag1 IS NOT NULL AND return_lag2 IS NOT NULL AND return_lag3 IS NOT NULL AND return_lag4 IS NOT NULL AND return_lag5 IS NOT NULL AND sma_7 IS NOT NULL AND sma_21 IS NOT NULL AND mom_7 IS NOT NULL AND vol_14 IS NOT NULL AND volume IS NOT NULL
), ranked AS (
    SELECT ticker, date, seq, row_number() OVER (PARTITION BY ticker ORDER BY date, seq) AS place, count(*) OVER (PARTITION BY ticker) AS n
    FROM full_rows WHERE y_day1 IS NOT NULL
), train AS (
    SELECT ticker, date, seq FROM ranked WHERE place <= floor(n * 0.8::DOUBLE)
), ends AS (
    SELECT ticker, max((date, seq)) AS last FROM train GROUP BY ticker
), v AS (
    SELECT ticker, feature, value, recent FROM (
        SELECT r.*, (r.date, r.seq) > e.last AS recent FROM full_rows r JOIN ends e USING (ticker)
        WHERE (r.date, r.seq) > e.last OR r.y_day1 IS NOT NULL
    ) UNPIVOT (value FOR feature IN (return_lag1, return_lag2, return_lag3, return_lag4, return_lag5, sma_7, sma_21, mom_7, vol_14, volume))
), shares AS (
    SELECT *, count(*) FILTER (WHERE NOT recent) OVER u / count(*) FILTER (WHERE NOT recent) OVER g AS of_train,
              count(*) FILTER (WHERE recent) OVER u / count(*) FILTER (WHERE recent) OVER g AS of_recent
    FROM v WINDOW g AS (PARTITION BY ticker, feature), u AS (PARTITION BY ticker, feature ORDER BY value RANGE UNBOUNDED PRECEDING)
)
SELECT ticker, feature,
       count(*) FILTER (WHERE NOT recent) AS rows_train, count(*) FILTER (WHERE recent) AS rows_recent,
       avg(value) FILTER (WHERE NOT recent) AS mean_train, avg(value) FILTER (WHERE recent) AS mean_recent,
       max(abs(of_train - of_recent)) AS drift
FROM shares GROUP BY ticker, feature
HAVING rows_train > 0 AND rows_recent > 0
