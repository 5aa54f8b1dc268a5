-- Forty equal-width bins of pred - actual per ticker, horizon and run, empty bins included.
WITH r AS (
    SELECT ticker, horizon, run_id, pred - actual AS r FROM prediction_log WHERE pred IS NOT NULL AND actual IS NOT NULL
), g AS (
    SELECT ticker, horizon, run_id, min(r) AS lo0, max(r) AS hi0 FROM r GROUP BY ALL
), g2 AS (
    SELECT ticker, horizon, run_id,
        CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM g
), g3 AS (
    SELECT *, (hi - lo) / 40 AS w FROM g2
), b AS (
    SELECT r.ticker, r.horizon, r.run_id, least(floor((r.r - g3.lo) / g3.w)::INT + 1, 40) AS bin
    FROM r JOIN g3 ON r.ticker = g3.ticker AND r.horizon = g3.horizon AND r.run_id = g3.run_id
), c AS (
    SELECT ticker, horizon, run_id, bin, count(*) AS cnt FROM b GROUP BY ALL
), bins AS (
    SELECT g3.*, unnest(range(1, 41))::INT AS bin FROM g3
)
SELECT bins.ticker, bins.horizon, bins.run_id, bins.bin,
    bins.lo + (bins.bin - 1) * bins.w AS bin_lo,
    bins.lo + bins.bin * bins.w AS bin_hi,
    coalesce(c.cnt, 0) AS count
FROM bins LEFT JOIN c ON c.ticker = bins.ticker AND c.horizon = bins.horizon AND c.run_id = bins.run_id AND c.bin = bins.bin
