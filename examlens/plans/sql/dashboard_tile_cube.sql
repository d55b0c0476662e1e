WITH a AS (SELECT DISTINCT * FROM answers),
latest AS (
  SELECT student_id, test_id, submit_time, completion_status FROM submissions
  WHERE student_id IS NOT NULL AND test_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, test_id ORDER BY submit_time DESC NULLS LAST, submission_id DESC) = 1
),
f AS (
  SELECT a.student_id, a.test_id, min(s.start_time) AS started,
         avg(CASE WHEN submitted_option = correct_option THEN 1.0 WHEN submitted_option <> correct_option THEN 0 END) AS score
  FROM a JOIN questions q USING (question_id) JOIN sessions s USING (session_id)
  GROUP BY 1, 2
),
t AS (
  SELECT f.*, title, epoch_us(submit_time) - epoch_us(started) AS us,
         CASE WHEN completion_status = 'completed' THEN 'completed' WHEN completion_status IS NOT NULL THEN 'incomplete' END AS outcome
  FROM f LEFT JOIN latest l ON f.student_id = l.student_id AND f.test_id = l.test_id LEFT JOIN tests ON f.test_id = tests.test_id
  WHERE started::DATE BETWEEN '2026-10-01' AND '2026-10-31'
)
SELECT grouping(title) = 1 AS all_titles, title, grouping(outcome) = 1 AS all_outcomes, outcome,
       count(*) AS attempts, count(DISTINCT student_id) AS students, avg(score) AS avg_score, avg(us) / 1e6 AS avg_seconds_to_submit
FROM t GROUP BY CUBE (title, outcome)
