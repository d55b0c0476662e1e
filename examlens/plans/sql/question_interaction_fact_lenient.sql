-- Interaction fact with null keys dropped, last non-null option, unanswered counted wrong.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (
  SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id
  WHERE a.student_id IS NOT NULL AND a.test_id IS NOT NULL AND a.question_id IS NOT NULL
),
f AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time,
         max("timestamp") AS last_answer_time,
         count(*)::BIGINT AS answer_count,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC)
           FILTER (WHERE submitted_option IS NOT NULL) AS final_answer_option,
         max(correct_option) AS k
  FROM g GROUP BY student_id, test_id, question_id
)
SELECT student_id, test_id, question_id, first_answer_time, last_answer_time, answer_count,
       final_answer_option, coalesce(final_answer_option = k, false) AS is_correct,
       answer_count > 1 AS revisited,
       (epoch_us(last_answer_time) - epoch_us(first_answer_time)) / 1000000.0 AS time_spent
FROM f
