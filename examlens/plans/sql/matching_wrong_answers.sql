-- Pairs of students with at least two equal wrong answers a minute apart or less.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
         count(*) AS answer_count, max(correct_option) AS correct_option,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS option
  FROM g GROUP BY student_id, test_id, question_id
),
w AS (
  SELECT *, count(*) OVER (PARTITION BY student_id, test_id) AS wrong
  FROM f1 WHERE option <> correct_option AND student_id IS NOT NULL AND test_id IS NOT NULL AND last_answer_time IS NOT NULL
)
SELECT x.test_id, x.student_id AS student_a, y.student_id AS student_b, count(*) AS matches,
       max(x.wrong) AS wrong_a, max(y.wrong) AS wrong_b
FROM w x JOIN w y ON x.test_id = y.test_id AND x.question_id = y.question_id AND x.option = y.option
  AND x.student_id < y.student_id
  AND abs(epoch_us(x.last_answer_time) - epoch_us(y.last_answer_time)) <= 60000000
GROUP BY ALL HAVING count(*) >= 2
