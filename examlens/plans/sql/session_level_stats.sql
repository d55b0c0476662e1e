-- Per student and test: time on questions, questions touched, correct final answers.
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
)
SELECT student_id, test_id,
       CASE WHEN count(span_us) > 0 THEN sum(span_us)::DOUBLE / 1000000.0 END AS total_time_spent,
       count(DISTINCT question_id)::BIGINT AS questions_touched,
       count(*) FILTER (WHERE is_correct)::BIGINT AS total_correct
FROM f1 GROUP BY student_id, test_id
