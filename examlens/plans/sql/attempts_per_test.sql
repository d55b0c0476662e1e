-- Attempts per test with its title.
WITH a AS (SELECT DISTINCT * FROM answers),
k AS (
  SELECT a.*, q.correct_option, s.start_time AS session_start
  FROM a JOIN questions q ON a.question_id = q.question_id
         JOIN sessions s ON a.session_id = s.session_id
),
p AS (
  SELECT student_id, test_id, min(session_start) AS test_start_time,
         count(DISTINCT session_id) AS total_sessions, count(*) AS questions_answered,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS total_time_spent,
         avg(CASE WHEN submitted_option IS NULL OR correct_option IS NULL THEN NULL
                  WHEN submitted_option = correct_option THEN 1.0 ELSE 0.0 END) AS score
  FROM k GROUP BY student_id, test_id
),
l AS (
  SELECT student_id, test_id,
         last(submit_time ORDER BY submit_time ASC NULLS FIRST, submission_id ASC) AS test_submit_time,
         last(completion_status ORDER BY submit_time ASC NULLS FIRST, submission_id ASC) AS completion_status
  FROM submissions WHERE student_id IS NOT NULL AND test_id IS NOT NULL GROUP BY student_id, test_id
),
f2 AS (
  SELECT p.*, l.test_submit_time, l.completion_status
  FROM p LEFT JOIN l ON p.student_id = l.student_id AND p.test_id = l.test_id
)
SELECT f2.test_id, t.title, count(*)::BIGINT AS attempts
FROM f2 LEFT JOIN tests t ON f2.test_id = t.test_id
WHERE f2.test_id IS NOT NULL GROUP BY f2.test_id, t.title
