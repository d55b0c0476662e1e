-- The two newest runs of every pipeline.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_id DESC) AS rn FROM run_log)
SELECT pipeline_name, rn::INTEGER AS run_rank, run_id, kind, window_start, window_end, status
FROM r WHERE rn <= 2
