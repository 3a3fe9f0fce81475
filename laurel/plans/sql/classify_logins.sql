-- Outcome and audit action of every login post.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id) AS copy FROM web_requests
    ) WHERE copy = 1 AND http_method = 'POST' AND split_part(url, '?', 1) = '/auth/login'
), e AS (
    SELECT *,
           regexp_replace(form_email, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS trimmed
    FROM r
), v AS (
    SELECT *, coalesce(regexp_matches(trimmed, '^[^\s\x0B@]+@[^\s\x0B@]+\.[^\s\x0B@]+$'), false) AS valid FROM e
), acct AS (
    SELECT lower(email) AS email_key, arg_min(account_id, account_id) AS account_id,
           arg_min(is_active, account_id) AS is_active
    FROM accounts GROUP BY lower(email)
), m AS (
    SELECT v.request_id, v.valid, v.password_ok, a.account_id, a.is_active
    FROM v LEFT JOIN acct a ON v.valid AND lower(v.trimmed) = a.email_key
), o AS (
    SELECT request_id, account_id,
           CASE WHEN NOT valid THEN 'invalid_form'
                WHEN account_id IS NULL THEN 'unknown_email'
                WHEN NOT coalesce(is_active, false) THEN 'disabled'
                WHEN NOT coalesce(password_ok, false) THEN 'wrong_secret'
                ELSE 'success' END AS outcome
    FROM m
)
SELECT request_id, outcome, account_id,
       CASE WHEN outcome IN ('unknown_email', 'wrong_secret') THEN 'login_failed'
            WHEN outcome = 'success' THEN 'login_success' END AS audit_action
FROM o
