-- The 20 (programme, institution) groups with the most distinct eligible graduates.
WITH eligible AS (
    SELECT q.title, q.issuer, p.account_id
    FROM qualifications q
    JOIN profiles p ON p.profile_id = q.profile_id
    JOIN accounts a ON a.account_id = p.account_id
    WHERE q.section = 'degree' AND a.is_verified AND a.is_active
)
SELECT min(title) AS programme, min(issuer) AS institution, count(DISTINCT account_id) AS count
FROM eligible
GROUP BY lower(strip_accents(title)), lower(strip_accents(issuer))
ORDER BY count DESC, programme ASC NULLS FIRST, institution ASC NULLS FIRST
LIMIT 20
