-- Features per account and month of the feature date.
SELECT account_id, CAST(date_trunc('month', featured_date) AS DATE) AS month, count(*) AS win_count
FROM featured
GROUP BY 1, 2
