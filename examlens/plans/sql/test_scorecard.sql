-- Per attempt: test size, attempted, revisited and correct final answers, accuracy, time to submit.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id, count(*) > 1 AS revisited,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) = max(correct_option) AS is_correct
  FROM g GROUP BY student_id, test_id, question_id
),
k AS (
  SELECT a.*, s.start_time AS session_start
  FROM a JOIN questions q ON a.question_id = q.question_id JOIN sessions s ON a.session_id = s.session_id
),
p AS (SELECT student_id, test_id, min(session_start) AS test_start_time, count(DISTINCT session_id)::BIGINT AS total_sessions
      FROM k GROUP BY student_id, test_id),
l AS (
  SELECT student_id, test_id,
         last(submit_time ORDER BY submit_time ASC NULLS FIRST, submission_id ASC) AS test_submit_time,
         last(completion_status ORDER BY submit_time ASC NULLS FIRST, submission_id ASC) AS completion_status
  FROM submissions WHERE student_id IS NOT NULL AND test_id IS NOT NULL GROUP BY student_id, test_id
),
qc AS (SELECT test_id, count(*) AS n FROM questions WHERE test_id IS NOT NULL GROUP BY test_id),
fa AS (SELECT student_id, test_id, count(*) AS attempted, count(*) FILTER (WHERE revisited) AS revisited,
              count(*) FILTER (WHERE is_correct) AS correct FROM f1 GROUP BY student_id, test_id)
SELECT p.student_id, p.test_id, p.test_start_time, l.test_submit_time, l.completion_status, p.total_sessions,
       coalesce(qc.n, 0)::BIGINT AS total_questions,
       coalesce(fa.attempted, 0)::BIGINT AS questions_attempted,
       coalesce(fa.revisited, 0)::BIGINT AS questions_revisited,
       coalesce(fa.correct, 0)::BIGINT AS correct_answers,
       CASE WHEN coalesce(fa.attempted, 0) > 0 THEN ((20000 * (coalesce(fa.correct, 0)) + (coalesce(fa.attempted, 0))) // (2 * (coalesce(fa.attempted, 0)))) / 100.0 END AS accuracy_percent,
       (epoch_us(l.test_submit_time) - epoch_us(p.test_start_time)) / 1000000.0 AS time_spent,
       (epoch_us(l.test_submit_time) - epoch_us(p.test_start_time)) / 1000000.0 / NULLIF(coalesce(fa.attempted, 0), 0) AS avg_time_per_question
FROM p
LEFT JOIN l ON p.student_id = l.student_id AND p.test_id = l.test_id
LEFT JOIN qc ON p.test_id = qc.test_id
LEFT JOIN fa ON p.student_id IS NOT DISTINCT FROM fa.student_id AND p.test_id IS NOT DISTINCT FROM fa.test_id
