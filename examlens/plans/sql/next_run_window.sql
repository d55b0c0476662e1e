-- Next load window per pipeline at the end of term.
SELECT pipeline_name,
       coalesce(max(window_end) FILTER (WHERE kind = 'scheduled' AND status = 'success'),
                min(window_start) FILTER (WHERE kind = 'scheduled' AND status = 'failed'),
                TIMESTAMP '2026-12-20 23:00:00') AS window_start,
       TIMESTAMP '2026-12-21 00:00:00' AS window_end
FROM run_log GROUP BY pipeline_name
