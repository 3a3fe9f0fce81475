-- Unused one-time tokens expiring strictly after the snapshot time.
SELECT token_id, kind, account_id, CAST(expires_at AS TIMESTAMP) AS expires_at
FROM one_time_tokens
WHERE used_at IS NULL AND expires_at > TIMESTAMPTZ '2026-01-11 00:00:00+00'
