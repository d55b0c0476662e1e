-- Pipelines whose two newest runs both failed.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_id DESC) AS rn FROM run_log)
SELECT pipeline_name, max(run_id) AS latest_run_id, count(*)::BIGINT AS failed_runs
FROM r WHERE rn <= 2 GROUP BY pipeline_name
HAVING count(*) = 2 AND count(*) FILTER (WHERE status = 'failed') = 2
