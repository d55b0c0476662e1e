-- Per test: answers stamped at or after their session's expiry.
WITH a AS (SELECT DISTINCT * FROM answers),
late AS (SELECT a.test_id, a.session_id, epoch_us(a."timestamp") - epoch_us(s.expiry_time) AS us
         FROM a JOIN sessions s ON a.session_id = s.session_id
         WHERE s.expiry_time IS NOT NULL AND a."timestamp" >= s.expiry_time)
SELECT test_id, count(*)::BIGINT AS late_answers, count(DISTINCT session_id)::BIGINT AS sessions_affected,
       max(us)::DOUBLE / 1000000.0 AS max_delay_seconds
FROM late GROUP BY test_id
