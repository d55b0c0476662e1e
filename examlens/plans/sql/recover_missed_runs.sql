-- The backfill runs that close each fact pipeline's gaps, one per unbroken stretch.
WITH bounds AS (
  SELECT pipeline_name, date_trunc('hour', min(window_start)) AS f,
         least(max(window_end), TIMESTAMP '2026-12-21') AS t
  FROM run_log WHERE pipeline_name IN ('interaction_hourly', 'summary_hourly', 'funnel_hourly') GROUP BY ALL
),
hours AS (
  SELECT pipeline_name, unnest(generate_series(f, t - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM bounds
),
missed AS (
  SELECT pipeline_name, h, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY pipeline_name ORDER BY h) AS stretch
  FROM hours x WHERE NOT EXISTS (
    SELECT 1 FROM run_log r WHERE r.pipeline_name = x.pipeline_name AND r.status = 'success'
      AND r.window_start <= h AND r.window_end >= h + INTERVAL 1 HOUR
  )
)
SELECT pipeline_name, 'backfill' AS kind, min(h) AS window_start, max(h) + INTERVAL 1 HOUR AS window_end,
       'success' AS status
FROM missed GROUP BY pipeline_name, stretch
