-- Active, expired and abandoned sessions overall.
WITH o AS (SELECT DISTINCT student_id, test_id FROM submissions WHERE completion_status IS NOT NULL),
m AS (
  SELECT coalesce(s.expiry_time < TIMESTAMP '2026-12-21 00:00:00', false) AS expired, o.student_id IS NULL AS no_outcome
  FROM sessions s LEFT JOIN o ON s.student_id = o.student_id AND s.test_id = o.test_id
)
SELECT NULL::BIGINT AS test_id,
       count(*) FILTER (WHERE NOT expired)::BIGINT AS active_sessions,
       count(*) FILTER (WHERE expired)::BIGINT AS expired_sessions,
       count(*) FILTER (WHERE expired AND no_outcome)::BIGINT AS abandoned_sessions
FROM m
