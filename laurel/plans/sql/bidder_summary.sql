-- The bidding dashboard of 3 January 2026 for every account.
WITH today AS (
    SELECT b.* FROM bids b JOIN bid_cycles c ON c.cycle_id = b.cycle_id WHERE c.cycle_date = DATE '2026-01-03'
), tops AS (
    SELECT cycle_id, max(current_bid_amount) AS top FROM today GROUP BY cycle_id
), first_bid AS (
    SELECT account_id, bid_id, current_bid_amount, cycle_id FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at, bid_id) AS r FROM today
    ) WHERE r = 1
), wins AS (
    SELECT account_id, count(*) AS wins FROM featured
    WHERE date_trunc('month', featured_date) = DATE '2026-01-01' GROUP BY account_id
), bonus AS (
    SELECT DISTINCT account_id FROM event_attendance
    WHERE attended AND date_trunc('month', event_date) = DATE '2026-01-01'
), counts AS (
    SELECT account_id, count(*) AS n FROM bids GROUP BY account_id
)
SELECT a.account_id,
       f.bid_id AS today_bid_id,
       f.current_bid_amount AS today_amount,
       CASE WHEN f.bid_id IS NULL THEN NULL ELSE f.current_bid_amount = t.top END AS is_winning,
       coalesce(w.wins, 0) AS wins_this_month,
       CAST(CASE WHEN b.account_id IS NOT NULL THEN 4 ELSE 3 END AS INTEGER) AS monthly_limit,
       coalesce(w.wins, 0) < CASE WHEN b.account_id IS NOT NULL THEN 4 ELSE 3 END AS can_bid,
       coalesce(k.n, 0) AS bid_count
FROM accounts a
LEFT JOIN first_bid f ON f.account_id = a.account_id
LEFT JOIN tops t ON t.cycle_id = f.cycle_id
LEFT JOIN wins w ON w.account_id = a.account_id
LEFT JOIN bonus b ON b.account_id = a.account_id
LEFT JOIN counts k ON k.account_id = a.account_id
