-- Accounts with an attended event per calendar month.
SELECT DISTINCT account_id, CAST(date_trunc('month', event_date) AS DATE) AS month
FROM event_attendance
WHERE attended
