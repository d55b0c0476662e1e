-- Sessions paired with each null-status submission of the pair, or unpaired.
SELECT s.session_id, sub.submission_id, s.student_id, s.test_id, s.expiry_time
FROM sessions s LEFT JOIN submissions sub ON s.student_id = sub.student_id AND s.test_id = sub.test_id
WHERE sub.completion_status IS NULL
