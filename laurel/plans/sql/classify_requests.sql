-- Bearer authentication and analytics scope of every API request.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id) AS copy FROM web_requests
    ) WHERE copy = 1 AND starts_with(split_part(url, '?', 1), '/api/')
), h AS (
    SELECT *,
           CASE WHEN starts_with("authorization", 'Bearer ') AND length("authorization") > 7
                THEN sha256(substr("authorization", 8)) END AS secret_hash
    FROM r
), j AS (
    SELECT h.request_id, h.handler_status, split_part(h.url, '?', 1) AS path,
           t.token_id, t.account_id AS token_account,
           list_transform(string_split(t.permissions, ','), lambda s: trim(s)) AS scopes
    FROM h
    LEFT JOIN api_tokens t
      ON t.token_hash = h.secret_hash AND t.is_active AND (t.expires_at IS NULL OR t.expires_at > h.ts)
), d AS (
    SELECT *,
           path IN ('/api/analytics/certifications', '/api/analytics/courses', '/api/analytics/employment',
                    '/api/analytics/degrees', '/api/analytics/bidding', '/api/analytics/alumni',
                    '/api/analytics/graduation-years') AS needs_scope
    FROM j
)
SELECT request_id,
       CASE WHEN token_id IS NULL THEN 'unauthenticated'
            WHEN needs_scope AND NOT list_contains(scopes, 'read:analytics') THEN 'forbidden'
            ELSE 'allowed' END AS decision,
       CAST(CASE WHEN token_id IS NULL THEN 401
                 WHEN needs_scope AND NOT list_contains(scopes, 'read:analytics') THEN 403
                 ELSE handler_status END AS INTEGER) AS status,
       token_id AS api_token_id,
       token_account AS account_id
FROM d
