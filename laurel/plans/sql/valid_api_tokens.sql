-- Active API tokens that never expire or expire after the snapshot time.
SELECT token_id, account_id, permissions, CAST(expires_at AS TIMESTAMP) AS expires_at
FROM api_tokens
WHERE is_active AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-01-11 00:00:00+00')
