-- Per test: submissions, completed, incomplete, rate and mean time from first session.
WITH fs AS (SELECT student_id, test_id, min(start_time) AS first_start FROM sessions
            WHERE student_id IS NOT NULL AND test_id IS NOT NULL GROUP BY student_id, test_id),
j AS (SELECT sub.*, epoch_us(sub.submit_time) - epoch_us(fs.first_start) AS d
      FROM submissions sub LEFT JOIN fs ON sub.student_id = fs.student_id AND sub.test_id = fs.test_id
      WHERE sub.test_id IS NOT NULL)
SELECT test_id, count(*)::BIGINT AS total_submissions,
       count(*) FILTER (WHERE completion_status = 'completed')::BIGINT AS completed_submissions,
       count(*) FILTER (WHERE completion_status <> 'completed')::BIGINT AS incomplete_submissions,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE completion_status = 'completed')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS completion_rate,
       CASE WHEN count(d) > 0 THEN sum(d)::DOUBLE / (count(d) * 1000000.0) END AS avg_submit_time
FROM j GROUP BY test_id
