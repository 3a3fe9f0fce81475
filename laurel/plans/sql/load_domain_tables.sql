-- Rows read and rows left after dropping exact repeats, per table.
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS repeats_dropped FROM (
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS rows_kept
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles))
UNION ALL SELECT 'qualifications', (SELECT count(*) FROM qualifications), (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifications))
UNION ALL SELECT 'employment', (SELECT count(*) FROM employment), (SELECT count(*) FROM (SELECT DISTINCT * FROM employment))
UNION ALL SELECT 'event_attendance', (SELECT count(*) FROM event_attendance), (SELECT count(*) FROM (SELECT DISTINCT * FROM event_attendance))
UNION ALL SELECT 'bid_cycles', (SELECT count(*) FROM bid_cycles), (SELECT count(*) FROM (SELECT DISTINCT * FROM bid_cycles))
UNION ALL SELECT 'bids', (SELECT count(*) FROM bids), (SELECT count(*) FROM (SELECT DISTINCT * FROM bids))
UNION ALL SELECT 'featured', (SELECT count(*) FROM featured), (SELECT count(*) FROM (SELECT DISTINCT * FROM featured))
UNION ALL SELECT 'bid_commands', (SELECT count(*) FROM bid_commands), (SELECT count(*) FROM (SELECT DISTINCT * FROM bid_commands))
UNION ALL SELECT 'api_tokens', (SELECT count(*) FROM api_tokens), (SELECT count(*) FROM (SELECT DISTINCT * FROM api_tokens))
UNION ALL SELECT 'one_time_tokens', (SELECT count(*) FROM one_time_tokens), (SELECT count(*) FROM (SELECT DISTINCT * FROM one_time_tokens))
UNION ALL SELECT 'web_requests', (SELECT count(*) FROM web_requests), (SELECT count(*) FROM (SELECT DISTINCT * FROM web_requests))
)
