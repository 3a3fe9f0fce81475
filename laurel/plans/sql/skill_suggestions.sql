-- Skills that people with a member's job titles most often have and the member lacks, five a member.
WITH member AS (
    SELECT profile_id, account_id FROM profiles JOIN accounts USING (account_id) WHERE is_verified AND is_active
), entry AS (
    SELECT account_id, section, trim(title, E' \t\n\r') AS title, lower(strip_accents(trim(title, E' \t\n\r'))) AS title_key
    FROM qualifications JOIN member USING (profile_id)
    WHERE section IN ('certification', 'short_course') AND title IS NOT NULL
), name AS (
    SELECT section, title_key, min(title) AS skill FROM entry GROUP BY ALL
), has AS (
    SELECT DISTINCT account_id, section, skill FROM entry JOIN name USING (section, title_key)
), works AS (
    SELECT DISTINCT account_id, lower(strip_accents(trim(job_title, E' \t\n\r'))) AS job
    FROM employment JOIN member USING (profile_id) WHERE is_current_role AND job_title IS NOT NULL
), share AS (
    SELECT job, section, skill, count(*) / any_value(people) AS score
    FROM works JOIN has USING (account_id) JOIN (SELECT job, count(*) AS people FROM works GROUP BY job) USING (job)
    GROUP BY ALL
), lacking AS (
    SELECT account_id, section, skill, max(score) AS score
    FROM works JOIN share USING (job) ANTI JOIN has USING (account_id, section, skill) GROUP BY ALL
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, section, skill) AS position,
       section, skill, score
FROM lacking QUALIFY position <= 5
