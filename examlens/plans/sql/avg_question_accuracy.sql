-- Unweighted mean of per-question accuracy.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
         count(*) AS answer_count,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) = max(correct_option) AS is_correct,
         count(*) > 1 AS revisited,
         epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS span_us
  FROM g GROUP BY student_id, test_id, question_id
),
q AS (SELECT question_id, 100.0 * count(*) FILTER (WHERE is_correct) / count(*) AS accuracy FROM f1 GROUP BY question_id)
SELECT count(*)::BIGINT AS questions, avg(accuracy) AS avg_accuracy_percent FROM q
