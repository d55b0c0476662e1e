-- Expired sessions that started in October, with abandonment and duration.
WITH l AS (SELECT session_id, max("timestamp") AS last_answer FROM answers GROUP BY session_id)
SELECT s.session_id, s.student_id, s.test_id, t.title, s.start_time, s.expiry_time, 'expired' AS state,
       NOT EXISTS (
         SELECT 1 FROM submissions u
         WHERE u.student_id = s.student_id AND u.test_id = s.test_id AND u.completion_status IS NOT NULL
       ) AS abandoned,
       (epoch_us(last_answer) - epoch_us(s.start_time)) / 1000000.0 AS duration_seconds
FROM sessions s LEFT JOIN tests t USING (test_id) LEFT JOIN l USING (session_id)
WHERE s.expiry_time < TIMESTAMP '2026-12-21' AND s.start_time::DATE BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
