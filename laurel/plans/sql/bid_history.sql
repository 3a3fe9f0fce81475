-- Bids whose cycle exists, with the cycle's date and status.
SELECT b.bid_id, b.account_id, b.cycle_id, c.cycle_date, c.status AS cycle_status, b.current_bid_amount,
       b.bid_status, b.is_winner, CAST(b.created_at AS TIMESTAMP) AS created_at,
       CAST(b.updated_at AS TIMESTAMP) AS updated_at
FROM bids b JOIN bid_cycles c ON c.cycle_id = b.cycle_id
