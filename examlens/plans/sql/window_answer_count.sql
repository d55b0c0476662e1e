-- Distinct answers in the default one-hour window.
SELECT count(DISTINCT answer_id)::BIGINT AS row_count FROM answers
WHERE "timestamp" >= TIMESTAMP '2026-11-02 00:00:00' AND "timestamp" < TIMESTAMP '2026-11-02 01:00:00'
