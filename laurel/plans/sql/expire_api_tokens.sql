-- API tokens after deactivating those expired before the snapshot time.
SELECT token_id,
       CASE WHEN coalesce(expires_at < TIMESTAMPTZ '2026-01-11 00:00:00+00', false) THEN false ELSE is_active END AS is_active,
       coalesce(expires_at < TIMESTAMPTZ '2026-01-11 00:00:00+00', false) AND coalesce(is_active, false) AS changed
FROM api_tokens
