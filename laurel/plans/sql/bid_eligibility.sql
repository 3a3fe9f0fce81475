-- Each account's December 2025 quota: 3, or 4 after an attended event that month.
WITH wins AS (
    SELECT account_id, count(*) AS wins FROM featured
    WHERE date_trunc('month', featured_date) = DATE '2025-12-01' GROUP BY account_id
), bonus AS (
    SELECT DISTINCT account_id FROM event_attendance
    WHERE attended AND date_trunc('month', event_date) = DATE '2025-12-01'
)
SELECT a.account_id,
       coalesce(w.wins, 0) AS wins,
       CAST(CASE WHEN b.account_id IS NOT NULL THEN 4 ELSE 3 END AS INTEGER) AS monthly_limit,
       coalesce(w.wins, 0) < CASE WHEN b.account_id IS NOT NULL THEN 4 ELSE 3 END AS can_bid
FROM accounts a
LEFT JOIN wins w ON w.account_id = a.account_id
LEFT JOIN bonus b ON b.account_id = a.account_id
