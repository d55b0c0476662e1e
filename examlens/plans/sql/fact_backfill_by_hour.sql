-- Interaction rows per clock hour over the term.
WITH a AS (SELECT DISTINCT * FROM answers
           WHERE "timestamp" >= TIMESTAMP '2026-09-01 00:00:00' AND "timestamp" < TIMESTAMP '2026-12-21 00:00:00'),
g AS (SELECT a.*, q.correct_option, date_trunc('hour', a."timestamp") AS window_start
      FROM a JOIN questions q ON a.question_id = q.question_id)
SELECT window_start, student_id, test_id, question_id,
       min("timestamp") AS first_answer_time, max("timestamp") AS last_answer_time,
       count(*)::BIGINT AS answer_count,
       last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) AS final_answer_option,
       last(submitted_option ORDER BY "timestamp" ASC NULLS FIRST, answer_id ASC) = max(correct_option) AS is_correct,
       count(*) > 1 AS revisited,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS time_spent
FROM g GROUP BY window_start, student_id, test_id, question_id
