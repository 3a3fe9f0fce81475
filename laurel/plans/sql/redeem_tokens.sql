-- Which one-time-link attempts consume their token; the first valid attempt wins.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id) AS copy FROM web_requests
    ) WHERE copy = 1
), attempts AS (
    SELECT request_id, ts, 'verification' AS kind,
           CASE WHEN regexp_matches(substr(url, strpos(url, '?') + 1), '(^|&)token=')
                THEN regexp_extract('&' || substr(url, strpos(url, '?') + 1), '&token=([^&#]*)', 1) END AS raw_token
    FROM r
    WHERE http_method = 'GET' AND split_part(url, '?', 1) = '/auth/verify-email' AND strpos(url, '?') > 0
    UNION ALL
    SELECT request_id, ts, 'verification', NULL
    FROM r
    WHERE http_method = 'GET' AND url = '/auth/verify-email'
    UNION ALL
    SELECT request_id, ts, 'reset', form_token
    FROM r
    WHERE http_method = 'POST' AND split_part(url, '?', 1) = '/auth/reset-password'
), j AS (
    SELECT a.*, t.token_id, t.account_id,
           coalesce(t.used_at <= a.ts, false) AS stored_used,
           coalesce(a.ts >= t.expires_at OR a.ts < t.created_at, false) AS expired
    FROM attempts a
    LEFT JOIN one_time_tokens t ON t.kind = a.kind AND t.token_hash = sha256(a.raw_token)
), w AS (
    SELECT token_id, min(ts) AS first_ts
    FROM j WHERE token_id IS NOT NULL AND NOT stored_used AND NOT expired GROUP BY token_id
), first_attempt AS (
    SELECT j.token_id, min(j.request_id) AS first_rid
    FROM j JOIN w ON w.token_id = j.token_id AND j.ts = w.first_ts
    WHERE NOT j.stored_used AND NOT j.expired
    GROUP BY j.token_id
), o AS (
    SELECT j.*, f.first_rid, w.first_ts
    FROM j LEFT JOIN w ON w.token_id = j.token_id LEFT JOIN first_attempt f ON f.token_id = j.token_id
)
SELECT request_id, kind, token_id, account_id,
       reason = 'redeemed' AS redeemed, reason
FROM (
    SELECT *,
           CASE WHEN token_id IS NULL THEN 'no_token'
                WHEN stored_used OR (first_ts IS NOT NULL AND (ts > first_ts OR (ts = first_ts AND request_id > first_rid))) THEN 'used'
                WHEN expired THEN 'expired'
                ELSE 'redeemed' END AS reason
    FROM o
)
