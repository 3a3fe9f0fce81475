-- Each bid and whether it equals its cycle's largest amount.
SELECT b.bid_id, b.cycle_id, b.account_id, b.current_bid_amount, b.current_bid_amount = m.top AS is_winning
FROM bids b
JOIN (SELECT cycle_id, max(current_bid_amount) AS top FROM bids GROUP BY cycle_id) m USING (cycle_id)
