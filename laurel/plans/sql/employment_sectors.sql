-- The 20 most common current job titles of eligible members.
WITH eligible AS (
    SELECT e.job_title
    FROM employment e
    JOIN profiles p ON p.profile_id = e.profile_id
    JOIN accounts a ON a.account_id = p.account_id
    WHERE e.is_current_role AND a.is_verified AND a.is_active
)
SELECT min(job_title) AS sector, count(*) AS count
FROM eligible
GROUP BY lower(strip_accents(job_title))
ORDER BY count DESC, sector ASC NULLS FIRST
LIMIT 20
