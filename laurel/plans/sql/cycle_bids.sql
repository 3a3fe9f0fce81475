-- Bids of existing accounts with the bidder's name and email.
SELECT b.bid_id, b.cycle_id, b.account_id, a.full_name, a.email, b.current_bid_amount, b.bid_status, CAST(b.created_at AS TIMESTAMP) AS created_at
FROM bids b JOIN accounts a ON a.account_id = b.account_id
