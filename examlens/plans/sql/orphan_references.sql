-- Foreign-key values with no parent row, with the child rows carrying them.
WITH a AS (SELECT DISTINCT * FROM answers),
refs AS (
  SELECT 'tests' AS child_table, 'teacher_id' AS child_column, teacher_id AS missing_id FROM tests WHERE teacher_id NOT IN (SELECT teacher_id FROM teachers)
  UNION ALL SELECT 'questions', 'test_id', test_id FROM questions WHERE test_id NOT IN (SELECT test_id FROM tests)
  UNION ALL SELECT 'sessions', 'test_id', test_id FROM sessions WHERE test_id NOT IN (SELECT test_id FROM tests)
  UNION ALL SELECT 'answers', 'test_id', test_id FROM a WHERE test_id NOT IN (SELECT test_id FROM tests)
  UNION ALL SELECT 'submissions', 'test_id', test_id FROM submissions WHERE test_id NOT IN (SELECT test_id FROM tests)
  UNION ALL SELECT 'sessions', 'student_id', student_id FROM sessions WHERE student_id NOT IN (SELECT student_id FROM students)
  UNION ALL SELECT 'answers', 'student_id', student_id FROM a WHERE student_id NOT IN (SELECT student_id FROM students)
  UNION ALL SELECT 'submissions', 'student_id', student_id FROM submissions WHERE student_id NOT IN (SELECT student_id FROM students)
  UNION ALL SELECT 'answers', 'question_id', question_id FROM a WHERE question_id NOT IN (SELECT question_id FROM questions)
  UNION ALL SELECT 'answers', 'session_id', session_id FROM a WHERE session_id NOT IN (SELECT session_id FROM sessions)
)
SELECT child_table, child_column, missing_id, count(*)::BIGINT AS orphan_rows
FROM refs WHERE missing_id IS NOT NULL GROUP BY child_table, child_column, missing_id
