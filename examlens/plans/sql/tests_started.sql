-- Test sittings started: distinct sessions.
SELECT count(DISTINCT session_id)::BIGINT AS tests_started FROM sessions
