-- Distinct answers, students and tests per clock hour of the answer time.
SELECT date_trunc('hour', "timestamp") AS hour_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS hour_end,
       count(DISTINCT answer_id)::BIGINT AS answers,
       count(DISTINCT student_id)::BIGINT AS students,
       count(DISTINCT test_id)::BIGINT AS tests
FROM answers WHERE "timestamp" IS NOT NULL
GROUP BY date_trunc('hour', "timestamp")
