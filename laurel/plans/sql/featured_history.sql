-- The 30 latest features with the winner's name.
SELECT f.featured_date, a.full_name, f.winning_bid_amount
FROM featured f JOIN accounts a ON a.account_id = f.account_id
ORDER BY f.featured_date DESC
LIMIT 30
