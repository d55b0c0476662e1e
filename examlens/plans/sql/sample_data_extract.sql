WITH chosen AS (
  SELECT test_id FROM tests WHERE start_time >= TIMESTAMP '2026-10-05' AND start_time < TIMESTAMP '2026-10-12'
),
a AS (SELECT * FROM answers WHERE test_id IN (FROM chosen)),
u AS (SELECT * FROM submissions WHERE test_id IN (FROM chosen)),
s AS (SELECT * FROM sessions WHERE test_id IN (FROM chosen) OR session_id IN (SELECT session_id FROM a)),
q AS (SELECT * FROM questions WHERE test_id IN (FROM chosen) OR question_id IN (SELECT question_id FROM a)),
t AS (
  SELECT * FROM tests
  WHERE test_id IN (FROM chosen) OR test_id IN (SELECT test_id FROM s UNION SELECT test_id FROM q)
),
p AS (
  SELECT * FROM students
  WHERE student_id IN (SELECT student_id FROM a UNION SELECT student_id FROM s UNION SELECT student_id FROM u)
)
SELECT DISTINCT 'answers' AS table_name, answer_id AS key_value FROM a
UNION ALL SELECT 'submissions', submission_id FROM u
UNION ALL SELECT 'sessions', session_id FROM s
UNION ALL SELECT 'questions', question_id FROM q
UNION ALL SELECT 'tests', test_id FROM t
UNION ALL SELECT 'students', student_id FROM p
UNION ALL SELECT 'teachers', teacher_id FROM teachers WHERE teacher_id IN (SELECT teacher_id FROM t)
