-- The hour of day with the most submissions; earliest hour on ties.
SELECT hour(submit_time)::INTEGER AS submit_hour, count(*)::BIGINT AS submissions
FROM submissions WHERE submit_time IS NOT NULL
GROUP BY 1 ORDER BY submissions DESC, submit_hour LIMIT 1
