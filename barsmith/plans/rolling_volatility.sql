-- Population volatility of log returns over 14 and 30 rows (needing 7 and 15 values).
WITH c AS (
    SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
    FROM daily_bars WHERE date IS NOT NULL AND "close" IS NOT NULL
), r AS (SELECT *, "close" / nullif(lag("close") OVER (PARTITION BY ticker ORDER BY date, seq), 0) AS ratio FROM c),
l AS (SELECT *, CASE WHEN ratio > 0 THEN ln(ratio) END AS lr FROM r)
SELECT ticker, date, seq, "close",
    CASE WHEN count(lr) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) >= 7 THEN stddev_pop(lr) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS vol_14,
    CASE WHEN count(lr) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 15 THEN stddev_pop(lr) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS vol_30
FROM l WINDOW w AS (PARTITION BY ticker ORDER BY date, seq)
