-- Submissions whose status is exactly 'completed'.
SELECT count(*) FILTER (WHERE completion_status = 'completed')::BIGINT AS tests_completed FROM submissions
