-- Feature quality score per ticker, as of 2025-01-01 00:00 UTC.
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
), q AS (
    SELECT t.ticker, count(f.ticker) AS n, count(f.return_lag1) AS complete, max(f.date) AS latest_date
    FROM (SELECT DISTINCT ticker FROM daily_bars) t LEFT JOIN f ON f.ticker = t.ticker GROUP BY t.ticker
), s AS (
    SELECT ticker, CASE WHEN n > 0 THEN n END AS total_rows, CASE WHEN n > 0 THEN 100.0::DOUBLE * complete / n END AS completeness, latest_date,
        floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - latest_date::TIMESTAMPTZ) / 86400000000)::INT AS age_days FROM q
)
SELECT ticker, total_rows, completeness, latest_date, age_days,
    coalesce(0.7::DOUBLE * completeness + CASE WHEN age_days <= 1 THEN 30.0 ELSE greatest(0.0, 30.0 - 5.0 * age_days) END, 0.0)::DOUBLE AS score FROM s
