-- data_quality_score points newer than 2024-12-25 00:00 UTC.
SELECT timestamp, name, value, tags FROM metric_points
WHERE name = 'data_quality_score' AND timestamp > TIMESTAMPTZ '2024-12-25 00:00:00+00'
