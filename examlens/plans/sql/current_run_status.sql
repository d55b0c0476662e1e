-- Each pipeline's most recent run and its run counts.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_id DESC) AS rn,
                  count(*) OVER (PARTITION BY pipeline_name) AS runs_total,
                  count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY pipeline_name) AS runs_failed
           FROM run_log)
SELECT pipeline_name, run_id AS last_run_id, kind, window_start, window_end, status,
       runs_total::BIGINT AS runs_total, runs_failed::BIGINT AS runs_failed
FROM r WHERE rn = 1
