-- The ten newest runs by run id.
WITH runs AS (SELECT run_id FROM stage_log UNION SELECT run_id FROM run_results),
     st AS (SELECT run_id, count(*) AS stages FROM stage_log GROUP BY run_id)
SELECT row_number() OVER (ORDER BY r.run_id DESC)::INT AS rank, r.run_id,
    coalesce(rr.status, 'unknown') AS status,
    coalesce(rr.total_duration_seconds, 0.0)::DOUBLE AS duration_seconds,
    coalesce(st.stages, 0)::BIGINT AS stages,
    rr.timestamp
FROM runs r LEFT JOIN st ON st.run_id = r.run_id LEFT JOIN run_results rr ON rr.run_id = r.run_id
ORDER BY r.run_id DESC
LIMIT 10
