-- The leading bid per cycle: largest amount, earliest creation, smallest id.
SELECT cycle_id, bid_id, account_id, current_bid_amount, CAST(created_at AS TIMESTAMP) AS created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY current_bid_amount DESC, created_at, bid_id) AS r
    FROM bids
)
WHERE r = 1
