-- The metric points as they must read back from the log.
SELECT timestamp, name, value, tags FROM metric_points
