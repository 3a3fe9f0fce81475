-- Per cycle since 60 days before the snapshot date: bid count, mean (half up, 6 places), maximum.
WITH recent AS (
    SELECT cycle_id, cycle_date FROM bid_cycles WHERE cycle_date >= DATE '2026-01-11' - INTERVAL 60 DAY
), per_cycle AS (
    SELECT c.cycle_date,
           count(b.bid_id) AS n,
           sum(CAST(round(b.current_bid_amount * 100) AS BIGINT)) AS pence,
           max(b.current_bid_amount) AS top
    FROM recent c LEFT JOIN bids b ON b.cycle_id = c.cycle_id
    GROUP BY c.cycle_id, c.cycle_date
)
SELECT cycle_date,
       n AS total_bids,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(16,6))
            ELSE CAST(CAST((pence * 20000 + n) // (2 * n) AS DECIMAL(18,0)) / 1000000 AS DECIMAL(16,6)) END AS avg_bid,
       CAST(coalesce(top, 0) AS DECIMAL(10,2)) AS highest_bid
FROM per_cycle
