-- Current job titles of each degree programme's eligible graduates.
WITH degree AS (
    SELECT account_id, title, lower(strip_accents(title)) AS programme_key FROM qualifications q
    JOIN profiles p USING (profile_id) JOIN accounts a USING (account_id)
    WHERE a.is_verified AND a.is_active AND q.section = 'degree'
), role AS (
    SELECT account_id, job_title, lower(strip_accents(job_title)) AS sector_key FROM employment e
    JOIN profiles p USING (profile_id) JOIN accounts a USING (account_id)
    WHERE a.is_verified AND a.is_active AND e.is_current_role
), pairs AS (
    SELECT programme_key, sector_key, count(DISTINCT d.account_id) AS members
    FROM degree d LEFT JOIN role r USING (account_id) GROUP BY ALL
), programmes AS (
    SELECT programme_key, min(title) AS programme, count(DISTINCT account_id) AS graduates FROM degree GROUP BY ALL
), sectors AS (
    SELECT sector_key, min(job_title) AS sector FROM role GROUP BY ALL
)
SELECT programme, sector, members, graduates, members / graduates AS share
FROM pairs JOIN programmes USING (programme_key) LEFT JOIN sectors USING (sector_key)
