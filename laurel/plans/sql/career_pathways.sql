-- Moves between job titles, in the order in which eligible members started them.
WITH job AS (
    SELECT account_id, profile_id, entry_id, start_date, job_title, lower(strip_accents(job_title)) AS title_key
    FROM employment e
    JOIN profiles p USING (profile_id) JOIN accounts a USING (account_id)
    WHERE a.is_verified AND a.is_active AND e.start_date IS NOT NULL
), move AS (
    SELECT account_id, title_key AS to_key, lag(title_key) OVER w AS from_key,
           date_diff('day', lag(start_date) OVER w, start_date) AS days
    FROM job WINDOW w AS (PARTITION BY profile_id ORDER BY start_date, entry_id)
), name AS (
    SELECT title_key, min(job_title) AS title FROM job GROUP BY ALL
)
SELECT f.title AS from_title, t.title AS to_title, count(*) AS moves, count(DISTINCT account_id) AS members,
       avg(days) AS avg_days
FROM move JOIN name t ON t.title_key = to_key LEFT JOIN name f ON f.title_key = from_key
GROUP BY ALL
