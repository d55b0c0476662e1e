-- Per session: title, times, state at the end of term and abandonment.
WITH o AS (SELECT DISTINCT student_id, test_id FROM submissions WHERE completion_status IS NOT NULL)
SELECT s.session_id, s.student_id, s.test_id, t.title, s.start_time, s.expiry_time,
       CASE WHEN s.expiry_time < TIMESTAMP '2026-12-21 00:00:00' THEN 'expired' ELSE 'active' END AS state,
       coalesce(s.expiry_time < TIMESTAMP '2026-12-21 00:00:00', false) AND o.student_id IS NULL AS abandoned
FROM sessions s
LEFT JOIN tests t ON s.test_id = t.test_id
LEFT JOIN o ON s.student_id = o.student_id AND s.test_id = o.test_id
