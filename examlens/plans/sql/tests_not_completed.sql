-- Submissions with any other non-null status.
SELECT count(*) FILTER (WHERE completion_status <> 'completed')::BIGINT AS tests_not_completed FROM submissions
