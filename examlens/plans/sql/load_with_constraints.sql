-- One row per rejected row and column at fault; rejection passes down to children.
WITH teacher_faults AS (
  SELECT 'teachers' AS table_name, teacher_id AS key_value, 'email' AS column_name, 'repeated' AS reason
  FROM teachers t WHERE EXISTS (SELECT 1 FROM teachers o WHERE o.email = t.email AND o.teacher_id < t.teacher_id)
),
student_faults AS (
  SELECT 'students' AS table_name, student_id AS key_value, 'email' AS column_name, 'repeated' AS reason
  FROM students s WHERE EXISTS (SELECT 1 FROM students o WHERE o.email = s.email AND o.student_id < s.student_id)
),
test_faults AS (
  SELECT 'tests', test_id AS key_value, 'teacher_id', CASE WHEN p.teacher_id IS NULL THEN 'no parent' ELSE 'rejected parent' END
  FROM tests c LEFT JOIN teachers p USING (teacher_id)
  WHERE c.teacher_id IS NOT NULL AND (p.teacher_id IS NULL OR c.teacher_id IN (SELECT key_value FROM teacher_faults))
),
known_tests AS (SELECT test_id, test_id IN (SELECT key_value FROM test_faults) AS bad FROM tests),
known_students AS (SELECT student_id, student_id IN (SELECT key_value FROM student_faults) AS bad FROM students),
question_faults AS (
  SELECT 'questions', question_id AS key_value, 'options', 'invalid' FROM questions WHERE NOT json_valid(options)
  UNION ALL
  SELECT 'questions', question_id, 'test_id', CASE WHEN bad THEN 'rejected parent' ELSE 'no parent' END
  FROM questions c LEFT JOIN known_tests p USING (test_id) WHERE c.test_id IS NOT NULL AND coalesce(bad, true)
),
known_questions AS (SELECT question_id, question_id IN (SELECT key_value FROM question_faults) AS bad FROM questions),
session_faults AS (
  SELECT 'sessions', session_id AS key_value, 'test_id', CASE WHEN bad THEN 'rejected parent' ELSE 'no parent' END
  FROM sessions c LEFT JOIN known_tests p USING (test_id) WHERE c.test_id IS NOT NULL AND coalesce(bad, true)
  UNION ALL
  SELECT 'sessions', session_id, 'student_id', CASE WHEN bad THEN 'rejected parent' ELSE 'no parent' END
  FROM sessions c LEFT JOIN known_students p USING (student_id) WHERE c.student_id IS NOT NULL AND coalesce(bad, true)
),
known_sessions AS (SELECT session_id, session_id IN (SELECT key_value FROM session_faults) AS bad FROM sessions),
a AS (SELECT DISTINCT * FROM answers),
children AS (
  SELECT 'answers' AS table_name, answer_id AS key_value, 'test_id' AS column_name, a.test_id AS id, bad
  FROM a LEFT JOIN known_tests USING (test_id)
  UNION ALL SELECT 'answers', answer_id, 'student_id', a.student_id, bad FROM a LEFT JOIN known_students USING (student_id)
  UNION ALL SELECT 'answers', answer_id, 'question_id', a.question_id, bad FROM a LEFT JOIN known_questions USING (question_id)
  UNION ALL SELECT 'answers', answer_id, 'session_id', a.session_id, bad FROM a LEFT JOIN known_sessions USING (session_id)
  UNION ALL SELECT 'submissions', submission_id, 'test_id', c.test_id, bad FROM submissions c LEFT JOIN known_tests USING (test_id)
  UNION ALL SELECT 'submissions', submission_id, 'student_id', c.student_id, bad
  FROM submissions c LEFT JOIN known_students USING (student_id)
)
SELECT * FROM teacher_faults
UNION ALL SELECT * FROM student_faults
UNION ALL SELECT * FROM test_faults
UNION ALL SELECT * FROM question_faults
UNION ALL SELECT * FROM session_faults
UNION ALL SELECT table_name, key_value, column_name, CASE WHEN bad THEN 'rejected parent' ELSE 'no parent' END
FROM children WHERE id IS NOT NULL AND coalesce(bad, true)
