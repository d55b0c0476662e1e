-- Tests at the highest and lowest completion rate.
WITH r AS (
  SELECT test_id, CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE completion_status = 'completed')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS completion_rate
  FROM submissions WHERE test_id IS NOT NULL GROUP BY test_id
)
SELECT 'highest' AS extreme, test_id, completion_rate FROM r WHERE completion_rate = (SELECT max(completion_rate) FROM r)
UNION ALL
SELECT 'lowest' AS extreme, test_id, completion_rate FROM r WHERE completion_rate = (SELECT min(completion_rate) FROM r)
