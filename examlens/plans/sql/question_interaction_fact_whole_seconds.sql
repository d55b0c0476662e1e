-- Interaction fact with the span taken between times truncated to whole seconds.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (
  SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id
)
SELECT student_id, test_id, question_id,
       min("timestamp") AS first_answer_time,
       max("timestamp") AS last_answer_time,
       count(*)::BIGINT AS answer_count,
       last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS final_answer_option,
       last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) = max(correct_option) AS is_correct,
       count(*) > 1 AS revisited,
       (epoch(date_trunc('second', max("timestamp"))) - epoch(date_trunc('second', min("timestamp"))))::DOUBLE AS time_spent
FROM g
GROUP BY student_id, test_id, question_id
