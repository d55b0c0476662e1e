-- One row per distinct answer.
SELECT DISTINCT * FROM answers
