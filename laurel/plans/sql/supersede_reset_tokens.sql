-- Reset tokens after newer reset tokens of the same account cancel older unused ones.
SELECT token_id, account_id,
       CAST(CASE WHEN used_at IS NULL AND nxt IS NOT NULL THEN nxt ELSE used_at END AS TIMESTAMP) AS used_at,
       used_at IS NULL AND nxt IS NOT NULL AS superseded
FROM (
    SELECT *, lead(created_at) OVER (PARTITION BY account_id ORDER BY created_at, token_id) AS nxt
    FROM one_time_tokens
    WHERE kind = 'reset'
)
