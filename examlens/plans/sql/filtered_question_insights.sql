-- Question insights of the placement exam's answers in September and October.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
         count(*) AS answer_count, max(correct_option) AS correct_option,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS option
  FROM g GROUP BY student_id, test_id, question_id
),
k AS (
  SELECT *, epoch_us(last_answer_time) - epoch_us(first_answer_time) AS span
  FROM f1 WHERE last_answer_time::DATE BETWEEN DATE '2026-09-01' AND DATE '2026-10-31'
    AND test_id IN (SELECT test_id FROM tests WHERE title = 'Placement Exam: General Aptitude')
)
SELECT question_id, count(*) AS attempts, count(*) FILTER (WHERE option = correct_option) AS correct_answers,
       ((20000 * count(*) FILTER (WHERE option = correct_option) + count(*)) // (2 * count(*))) / 100.0 AS accuracy_percent,
       count(*) FILTER (WHERE answer_count > 1) AS revisit_count,
       sum(span)::DOUBLE / (count(span) * 1000000.0) AS avg_time_spent
FROM k GROUP BY question_id
