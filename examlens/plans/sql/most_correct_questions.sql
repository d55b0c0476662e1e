-- The ten questions with the highest share of correct final answers.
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
q AS (SELECT question_id, count(*)::BIGINT AS total_attempts, count(*) FILTER (WHERE is_correct)::BIGINT AS correct_attempts
      FROM f1 GROUP BY question_id),
r AS (SELECT *, CASE WHEN total_attempts > 0 THEN ((20000 * (correct_attempts) + (total_attempts)) // (2 * (total_attempts))) / 100.0 END AS accuracy_percent FROM q)
SELECT (row_number() OVER (ORDER BY accuracy_percent DESC NULLS FIRST, question_id))::INTEGER AS rank_no,
       question_id, total_attempts, correct_attempts, accuracy_percent
FROM r ORDER BY rank_no LIMIT 10
