-- Mean seconds from a session's start to its last answer.
WITH l AS (SELECT session_id, max("timestamp") AS last_ts FROM answers
           WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY session_id),
d AS (SELECT epoch_us(l.last_ts) - epoch_us(s.start_time) AS us
      FROM sessions s JOIN l ON s.session_id = l.session_id WHERE s.start_time IS NOT NULL)
SELECT count(*)::BIGINT AS sessions,
       CASE WHEN count(*) > 0 THEN sum(us)::DOUBLE / (count(*) * 1000000.0) END AS avg_duration_seconds
FROM d
