-- Per metric over the 30 days before 2025-01-01 00:00 UTC, NaN ignored.
WITH p AS (
    SELECT * FROM metric_points
    WHERE timestamp > TIMESTAMPTZ '2024-12-02 00:00:00+00' AND value IS NOT NULL AND value::VARCHAR NOT IN ('nan', '-nan')
)
SELECT name, count(*) AS points, arg_max(value, timestamp) AS latest, min(value) AS min, max(value) AS max,
    avg(value) AS mean, stddev_samp(value) AS std,
    CASE WHEN arg_max(value, timestamp) > arg_min(value, timestamp) THEN 'up' ELSE 'down' END AS trend
FROM p GROUP BY name
