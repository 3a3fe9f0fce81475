-- Certifications and short courses completed after graduating, per degree programme.
WITH dated AS (
    SELECT account_id, section, title, completion_date, lower(strip_accents(title)) AS title_key FROM qualifications q
    JOIN profiles p USING (profile_id) JOIN accounts a USING (account_id)
    WHERE a.is_verified AND a.is_active AND q.completion_date IS NOT NULL
), graduate AS (
    SELECT account_id, title_key AS programme_key, min(completion_date) AS graduated
    FROM dated WHERE section = 'degree' GROUP BY ALL
), pairs AS (
    SELECT programme_key, section, title_key, count(DISTINCT account_id) AS members
    FROM graduate JOIN dated USING (account_id)
    WHERE section IN ('certification', 'short_course') AND completion_date > graduated GROUP BY ALL
), names AS (
    SELECT section, title_key, min(title) AS title, count(DISTINCT account_id) AS holders FROM dated GROUP BY ALL
)
SELECT p.title AS programme, pairs.section, s.title AS skill, members, p.holders AS graduates,
       members / p.holders AS share
FROM pairs JOIN names p ON p.section = 'degree' AND p.title_key = programme_key
JOIN names s ON s.section = pairs.section AND s.title_key = pairs.title_key
