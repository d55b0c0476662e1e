-- Per question: time since the session's previous answer, or its start.
WITH a AS (SELECT DISTINCT * FROM answers WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL),
l AS (
  SELECT question_id, "timestamp" AS t, session_id,
         lag("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp", answer_id) AS previous
  FROM a
),
r AS (
  SELECT l.question_id, epoch_us(t) - epoch_us(coalesce(previous, CASE WHEN s.start_time <= t THEN s.start_time END)) AS us
  FROM l LEFT JOIN sessions s USING (session_id)
)
SELECT question_id, count(us) AS responses, sum(us)::DOUBLE / count(us) / 1000000.0 AS avg_seconds,
       median(us) / 1000000.0 AS median_seconds
FROM r JOIN questions USING (question_id) WHERE us IS NOT NULL GROUP BY question_id
