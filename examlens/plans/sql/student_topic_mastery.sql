-- Per student and topic: questions answered and accuracy, beside all students' accuracy.
WITH a AS (SELECT DISTINCT * FROM answers),
g AS (SELECT a.*, q.correct_option FROM a JOIN questions q ON a.question_id = q.question_id),
f1 AS (
  SELECT student_id, test_id, question_id,
         min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
         count(*) AS answer_count, max(correct_option) AS correct_option,
         last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS option
  FROM g GROUP BY student_id, test_id, question_id
),
t AS (SELECT DISTINCT question_id, lower(trim(topic)) AS topic FROM question_topics WHERE trim(topic) <> ''),
s AS (
  SELECT student_id, topic, count(*) AS n, count(*) FILTER (WHERE option = correct_option) AS c
  FROM f1 JOIN t USING (question_id) WHERE student_id IS NOT NULL GROUP BY ALL
)
SELECT student_id, topic, n AS questions_answered, c AS correct_answers,
       ((20000 * c + n) // (2 * n)) / 100.0 AS accuracy_percent,
       ((20000 * sum(c) OVER p + sum(n) OVER p)::BIGINT // (2 * sum(n) OVER p)::BIGINT) / 100.0 AS topic_accuracy_percent
FROM s WINDOW p AS (PARTITION BY topic)
