-- Per test: submissions, completed and incomplete ones and completion rate.
SELECT test_id, count(*)::BIGINT AS total_submissions,
       count(*) FILTER (WHERE completion_status = 'completed')::BIGINT AS completed_submissions,
       count(*) FILTER (WHERE completion_status <> 'completed')::BIGINT AS incomplete_submissions,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE completion_status = 'completed')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS completion_rate
FROM submissions WHERE test_id IS NOT NULL GROUP BY test_id
