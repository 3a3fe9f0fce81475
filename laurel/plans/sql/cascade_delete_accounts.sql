-- Rows removed (or owner links nulled) when deactivated accounts are deleted with their dependents.
WITH gone AS (SELECT DISTINCT account_id FROM accounts WHERE is_active = false),
gone_profiles AS (SELECT profile_id FROM profiles WHERE account_id IN (SELECT account_id FROM gone)),
gone_bids AS (SELECT bid_id FROM bids WHERE account_id IN (SELECT account_id FROM gone))
SELECT 'accounts' AS table_name, count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)) AS rows_deleted, CAST(0 AS BIGINT) AS rows_nulled FROM accounts
UNION ALL SELECT 'profiles', count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)), 0 FROM profiles
UNION ALL SELECT 'qualifications', count(*) FILTER (WHERE profile_id IN (SELECT profile_id FROM gone_profiles)), 0 FROM qualifications
UNION ALL SELECT 'employment', count(*) FILTER (WHERE profile_id IN (SELECT profile_id FROM gone_profiles)), 0 FROM employment
UNION ALL SELECT 'event_attendance', count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)), 0 FROM event_attendance
UNION ALL SELECT 'bids', count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)), 0 FROM bids
UNION ALL SELECT 'featured', count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone) OR bid_id IN (SELECT bid_id FROM gone_bids)), 0 FROM featured
UNION ALL SELECT 'one_time_tokens', count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)), 0 FROM one_time_tokens
UNION ALL SELECT 'api_tokens', 0, count(*) FILTER (WHERE account_id IN (SELECT account_id FROM gone)) FROM api_tokens
