-- Repeated and null primary keys of every base table and the run log.
WITH k AS (
  SELECT 'teachers' AS table_name, teacher_id AS key_value FROM teachers
  UNION ALL SELECT 'tests', test_id FROM tests
  UNION ALL SELECT 'questions', question_id FROM questions
  UNION ALL SELECT 'students', student_id FROM students
  UNION ALL SELECT 'sessions', session_id FROM sessions
  UNION ALL SELECT 'answers', answer_id FROM answers
  UNION ALL SELECT 'submissions', submission_id FROM submissions
  UNION ALL SELECT 'run_log', run_id FROM run_log
)
SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS violation,
       count(*)::BIGINT AS row_count
FROM k GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
