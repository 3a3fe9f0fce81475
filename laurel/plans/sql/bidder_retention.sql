-- Members of each first-bid month who bid in each later month.
WITH active AS (
    SELECT DISTINCT account_id, date_trunc('month', cycle_date)::DATE AS month FROM bids JOIN bid_cycles USING (cycle_id)
), cohort AS (
    SELECT account_id, min(month) AS cohort_month FROM active GROUP BY ALL
), size AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS bidders, cohort_size,
       count(*) / cohort_size AS share
FROM active JOIN cohort USING (account_id) JOIN size USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
