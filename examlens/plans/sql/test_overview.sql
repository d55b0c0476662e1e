-- Per test: title, attempts, starters, completions, completion rate, mean time and score.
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
),
att AS (SELECT test_id, count(*) AS attempts, avg(total_time_spent) AS avg_total_time_spent, avg(score) AS avg_score
        FROM f2 WHERE test_id IS NOT NULL GROUP BY test_id),
st AS (SELECT test_id, count(DISTINCT student_id) AS n FROM sessions
       WHERE test_id IS NOT NULL AND student_id IS NOT NULL GROUP BY test_id),
co AS (SELECT test_id, count(DISTINCT student_id) AS n FROM submissions
       WHERE completion_status = 'completed' AND student_id IS NOT NULL GROUP BY test_id),
fr AS (SELECT test_id, CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE completion_status = 'completed')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS completion_rate
       FROM submissions WHERE test_id IS NOT NULL GROUP BY test_id)
SELECT t.test_id, t.title, coalesce(att.attempts, 0)::BIGINT AS attempts,
       coalesce(st.n, 0)::BIGINT AS students_started, coalesce(co.n, 0)::BIGINT AS students_completed,
       fr.completion_rate, att.avg_total_time_spent, att.avg_score
FROM tests t
LEFT JOIN att ON t.test_id = att.test_id
LEFT JOIN st ON t.test_id = st.test_id
LEFT JOIN co ON t.test_id = co.test_id
LEFT JOIN fr ON t.test_id = fr.test_id
