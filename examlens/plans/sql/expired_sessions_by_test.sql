-- Per test: expired sessions whose student has no recorded outcome for the test.
SELECT s.test_id, count(*)::BIGINT AS expired_sessions
FROM sessions s LEFT JOIN submissions sub ON s.student_id = sub.student_id AND s.test_id = sub.test_id
WHERE sub.completion_status IS NULL AND s.expiry_time < TIMESTAMP '2026-12-21 00:00:00'
GROUP BY s.test_id
