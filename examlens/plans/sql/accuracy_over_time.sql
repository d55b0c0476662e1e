-- Share of final answers correct per calendar day of the last answer.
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
SELECT CAST(last_answer_time AS DATE) AS answer_date, NULL::BIGINT AS student_id,
       count(*)::BIGINT AS final_answers, count(*) FILTER (WHERE is_correct)::BIGINT AS correct_answers,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE is_correct)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS accuracy_percent
FROM f1 GROUP BY CAST(last_answer_time AS DATE)
