-- Every distinct answer with its question's key and exact-match correctness.
WITH a AS (SELECT DISTINCT * FROM answers)
SELECT a.answer_id, a.student_id, a.test_id, a.question_id, a.session_id,
       a.submitted_option, a."timestamp", q.correct_option,
       a.submitted_option = q.correct_option AS is_correct
FROM a JOIN questions q ON a.question_id = q.question_id
