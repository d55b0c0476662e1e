-- One metadata row per pipeline from its newest run.
SELECT pipeline_name, arg_max(window_end, run_id) AS last_run_time,
       last(status ORDER BY run_id) AS status
FROM run_log GROUP BY pipeline_name
