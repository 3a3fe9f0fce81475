-- Distinct eligible members per year of degree completion.
SELECT CAST(year(q.completion_date) AS INTEGER) AS graduation_year, count(DISTINCT p.account_id) AS count
FROM qualifications q
JOIN profiles p ON p.profile_id = q.profile_id
JOIN accounts a ON a.account_id = p.account_id
WHERE q.section = 'degree' AND q.completion_date IS NOT NULL AND a.is_verified AND a.is_active
GROUP BY 1
ORDER BY 1
