-- The hourly cleanup's action for every token of both tables.
SELECT 'one_time_tokens' AS token_table, token_id,
       CASE WHEN expires_at < TIMESTAMPTZ '2026-01-11 00:00:00+00' THEN 'deleted' ELSE 'kept' END AS action
FROM one_time_tokens
UNION ALL
SELECT 'api_tokens', token_id,
       CASE WHEN expires_at < TIMESTAMPTZ '2026-01-11 00:00:00+00' AND is_active THEN 'deactivated' ELSE 'kept' END
FROM api_tokens
