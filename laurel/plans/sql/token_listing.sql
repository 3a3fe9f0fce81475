-- API keys as listed for their owner: trimmed scopes, status from the flag, no hash.
SELECT token_id, account_id, token_name,
       list_filter(
           list_transform(string_split(permissions, ','),
                          lambda s: regexp_replace(s, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')),
           lambda s: s <> '') AS scopes,
       CASE WHEN is_active THEN 'Active' ELSE 'Revoked' END AS status,
       CAST(expires_at AS TIMESTAMP) AS expires_at, CAST(created_at AS TIMESTAMP) AS created_at
FROM api_tokens
