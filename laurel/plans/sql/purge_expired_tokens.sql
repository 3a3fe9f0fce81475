-- One-time tokens kept by the cleanup: expiring at or after the snapshot time.
SELECT token_id, kind, account_id, CAST(expires_at AS TIMESTAMP) AS expires_at, CAST(used_at AS TIMESTAMP) AS used_at
FROM one_time_tokens
WHERE expires_at >= TIMESTAMPTZ '2026-01-11 00:00:00+00'
