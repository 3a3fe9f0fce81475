-- The 20 most common (certification, provider) among eligible members; text folded by case and accents.
WITH eligible AS (
    SELECT q.title, q.issuer
    FROM qualifications q
    JOIN profiles p ON p.profile_id = q.profile_id
    JOIN accounts a ON a.account_id = p.account_id
    WHERE q.section = 'certification' AND a.is_verified AND a.is_active
)
SELECT min(title) AS certification, min(issuer) AS provider, count(*) AS count
FROM eligible
GROUP BY lower(strip_accents(title)), lower(strip_accents(issuer))
ORDER BY count DESC, certification ASC NULLS FIRST, provider ASC NULLS FIRST
LIMIT 20
