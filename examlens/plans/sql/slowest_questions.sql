-- The ten questions with the largest mean time between first and last attempt.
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
q AS (SELECT question_id, CASE WHEN count(span_us) > 0 THEN sum(span_us)::DOUBLE / (count(span_us) * 1000000.0) END AS avg_time_spent
      FROM f1 GROUP BY question_id)
SELECT (row_number() OVER (ORDER BY avg_time_spent DESC NULLS FIRST, question_id))::INTEGER AS rank_no, question_id, avg_time_spent
FROM q ORDER BY rank_no LIMIT 10
