-- Per question and final option: share of students, and correlation with their other answers.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
         count(*) AS answer_count, max(correct_option) AS correct_option,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS option
  FROM g GROUP BY student_id, test_id, question_id
),
r AS (
  SELECT *, CASE WHEN count(*) OVER p > 1 THEN
         (count(*) FILTER (WHERE option = correct_option) OVER p - coalesce(option = correct_option, false)::INT)::DOUBLE
         / (count(*) OVER p - 1) END AS rest
  FROM f1 WHERE student_id IS NOT NULL AND test_id IS NOT NULL
  WINDOW p AS (PARTITION BY student_id, test_id)
),
o AS (SELECT question_id, option, count(*) AS chosen, max(correct_option) AS correct_option FROM r GROUP BY ALL),
c AS (
  SELECT o.question_id, o.option, count(*) AS answers,
         CASE WHEN count(DISTINCT r.rest) > 1
               AND count(DISTINCT CASE WHEN r.rest IS NOT NULL THEN r.option IS NOT DISTINCT FROM o.option END) > 1
         THEN corr((r.option IS NOT DISTINCT FROM o.option)::INT, r.rest) END AS discrimination
  FROM o JOIN r USING (question_id) GROUP BY ALL
)
SELECT o.question_id, o.option AS final_answer_option, chosen,
       ((20000 * chosen + answers) // (2 * answers)) / 100.0 AS chosen_percent,
       o.option = correct_option AS is_key, round(discrimination, 6) AS discrimination
FROM o JOIN c ON o.question_id = c.question_id AND o.option IS NOT DISTINCT FROM c.option
