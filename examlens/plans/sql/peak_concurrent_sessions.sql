WITH s AS (SELECT start_time AS a, expiry_time AS b FROM sessions WHERE start_time <= expiry_time),
hours AS (SELECT date_trunc('hour', a) AS h, count(*) AS n FROM s GROUP BY 1),
steps AS (
  SELECT a AS t, 1 AS d FROM s
  UNION ALL SELECT b + INTERVAL 1 MICROSECOND, -1 FROM s
  UNION ALL SELECT h, 0 FROM hours
),
moments AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS open FROM steps GROUP BY t)
SELECT h AS hour_start, n AS sessions_started, max(open)::BIGINT AS peak_sessions,
       (SELECT min(m.t) FROM moments m WHERE date_trunc('hour', m.t) = h
        AND m.open = (SELECT max(o.open) FROM moments o WHERE date_trunc('hour', o.t) = h)) AS peak_time
FROM hours JOIN moments ON date_trunc('hour', t) = h
GROUP BY h, n
