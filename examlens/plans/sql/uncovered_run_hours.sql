-- Clock hours of each pipeline's active period no successful run covered.
WITH span AS (
  SELECT pipeline_name, date_trunc('hour', min(window_start)) AS f,
         CASE WHEN least(max(window_end), TIMESTAMP '2026-12-21 00:00:00') = date_trunc('hour', least(max(window_end), TIMESTAMP '2026-12-21 00:00:00'))
              THEN least(max(window_end), TIMESTAMP '2026-12-21 00:00:00')
              ELSE date_trunc('hour', least(max(window_end), TIMESTAMP '2026-12-21 00:00:00')) + INTERVAL 1 HOUR END AS t
  FROM run_log GROUP BY pipeline_name
),
hours AS (
  SELECT pipeline_name, unnest(generate_series(f, t - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM span WHERE t > f
)
SELECT h.pipeline_name, h.hour_start FROM hours h
WHERE NOT EXISTS (
  SELECT 1 FROM run_log r WHERE r.pipeline_name = h.pipeline_name AND r.status = 'success'
    AND r.window_start <= h.hour_start AND r.window_end >= h.hour_start + INTERVAL 1 HOUR
)
