-- Every (table, rule, row id) that breaks a declared key, reference, not-null or length rule.
SELECT DISTINCT table_name, rule, row_id FROM (
    SELECT 'accounts' AS table_name, 'primary_key' AS rule, account_id AS row_id FROM accounts WHERE account_id IS NULL
    UNION ALL SELECT 'accounts', 'primary_key', account_id FROM accounts WHERE account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE account_id IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE created_at IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE email IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE full_name IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE is_active IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE is_verified IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE password_hash IS NULL
    UNION ALL SELECT 'accounts', 'not_null', account_id FROM accounts WHERE updated_at IS NULL
    UNION ALL SELECT 'accounts', 'length', account_id FROM accounts WHERE length(full_name) > 255
    UNION ALL SELECT 'accounts', 'length', account_id FROM accounts WHERE length(email) > 255
    UNION ALL SELECT 'profiles' AS table_name, 'primary_key' AS rule, profile_id AS row_id FROM profiles WHERE profile_id IS NULL
    UNION ALL SELECT 'profiles', 'primary_key', profile_id FROM profiles WHERE profile_id IN (SELECT profile_id FROM profiles GROUP BY profile_id HAVING count(*) > 1)
    UNION ALL SELECT 'profiles', 'not_null', profile_id FROM profiles WHERE account_id IS NULL
    UNION ALL SELECT 'profiles', 'not_null', profile_id FROM profiles WHERE created_at IS NULL
    UNION ALL SELECT 'profiles', 'not_null', profile_id FROM profiles WHERE profile_id IS NULL
    UNION ALL SELECT 'profiles', 'not_null', profile_id FROM profiles WHERE updated_at IS NULL
    UNION ALL SELECT 'profiles', 'length', profile_id FROM profiles WHERE length(linkedin_url) > 2048
    UNION ALL SELECT 'profiles', 'length', profile_id FROM profiles WHERE length(profile_image_path) > 500
    UNION ALL SELECT 'profiles', 'reference', profile_id FROM profiles WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'qualifications' AS table_name, 'primary_key' AS rule, entry_id AS row_id FROM qualifications WHERE entry_id IS NULL
    UNION ALL SELECT 'qualifications', 'primary_key', entry_id FROM qualifications WHERE entry_id IN (SELECT entry_id FROM qualifications GROUP BY entry_id HAVING count(*) > 1)
    UNION ALL SELECT 'qualifications', 'not_null', entry_id FROM qualifications WHERE entry_id IS NULL
    UNION ALL SELECT 'qualifications', 'not_null', entry_id FROM qualifications WHERE profile_id IS NULL
    UNION ALL SELECT 'qualifications', 'not_null', entry_id FROM qualifications WHERE section IS NULL
    UNION ALL SELECT 'qualifications', 'not_null', entry_id FROM qualifications WHERE title IS NULL
    UNION ALL SELECT 'qualifications', 'length', entry_id FROM qualifications WHERE length(title) > 255
    UNION ALL SELECT 'qualifications', 'length', entry_id FROM qualifications WHERE length(issuer) > 255
    UNION ALL SELECT 'qualifications', 'length', entry_id FROM qualifications WHERE length(url) > 2048
    UNION ALL SELECT 'qualifications', 'reference', entry_id FROM qualifications WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles WHERE profile_id IS NOT NULL)
    UNION ALL SELECT 'employment' AS table_name, 'primary_key' AS rule, entry_id AS row_id FROM employment WHERE entry_id IS NULL
    UNION ALL SELECT 'employment', 'primary_key', entry_id FROM employment WHERE entry_id IN (SELECT entry_id FROM employment GROUP BY entry_id HAVING count(*) > 1)
    UNION ALL SELECT 'employment', 'not_null', entry_id FROM employment WHERE employer_name IS NULL
    UNION ALL SELECT 'employment', 'not_null', entry_id FROM employment WHERE entry_id IS NULL
    UNION ALL SELECT 'employment', 'not_null', entry_id FROM employment WHERE is_current_role IS NULL
    UNION ALL SELECT 'employment', 'not_null', entry_id FROM employment WHERE job_title IS NULL
    UNION ALL SELECT 'employment', 'not_null', entry_id FROM employment WHERE profile_id IS NULL
    UNION ALL SELECT 'employment', 'length', entry_id FROM employment WHERE length(employer_name) > 255
    UNION ALL SELECT 'employment', 'length', entry_id FROM employment WHERE length(job_title) > 255
    UNION ALL SELECT 'employment', 'reference', entry_id FROM employment WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles WHERE profile_id IS NOT NULL)
    UNION ALL SELECT 'event_attendance' AS table_name, 'primary_key' AS rule, attendance_id AS row_id FROM event_attendance WHERE attendance_id IS NULL
    UNION ALL SELECT 'event_attendance', 'primary_key', attendance_id FROM event_attendance WHERE attendance_id IN (SELECT attendance_id FROM event_attendance GROUP BY attendance_id HAVING count(*) > 1)
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE account_id IS NULL
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE attendance_id IS NULL
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE attended IS NULL
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE event_date IS NULL
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE event_id IS NULL
    UNION ALL SELECT 'event_attendance', 'not_null', attendance_id FROM event_attendance WHERE event_name IS NULL
    UNION ALL SELECT 'event_attendance', 'length', attendance_id FROM event_attendance WHERE length(event_name) > 255
    UNION ALL SELECT 'event_attendance', 'reference', attendance_id FROM event_attendance WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'bid_cycles' AS table_name, 'primary_key' AS rule, cycle_id AS row_id FROM bid_cycles WHERE cycle_id IS NULL
    UNION ALL SELECT 'bid_cycles', 'primary_key', cycle_id FROM bid_cycles WHERE cycle_id IN (SELECT cycle_id FROM bid_cycles GROUP BY cycle_id HAVING count(*) > 1)
    UNION ALL SELECT 'bid_cycles', 'not_null', cycle_id FROM bid_cycles WHERE created_at IS NULL
    UNION ALL SELECT 'bid_cycles', 'not_null', cycle_id FROM bid_cycles WHERE cycle_date IS NULL
    UNION ALL SELECT 'bid_cycles', 'not_null', cycle_id FROM bid_cycles WHERE cycle_id IS NULL
    UNION ALL SELECT 'bid_cycles', 'not_null', cycle_id FROM bid_cycles WHERE status IS NULL
    UNION ALL SELECT 'bids' AS table_name, 'primary_key' AS rule, bid_id AS row_id FROM bids WHERE bid_id IS NULL
    UNION ALL SELECT 'bids', 'primary_key', bid_id FROM bids WHERE bid_id IN (SELECT bid_id FROM bids GROUP BY bid_id HAVING count(*) > 1)
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE account_id IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE bid_id IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE bid_status IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE created_at IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE current_bid_amount IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE cycle_id IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE is_winner IS NULL
    UNION ALL SELECT 'bids', 'not_null', bid_id FROM bids WHERE updated_at IS NULL
    UNION ALL SELECT 'bids', 'reference', bid_id FROM bids WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'bids', 'reference', bid_id FROM bids WHERE cycle_id IS NOT NULL AND cycle_id NOT IN (SELECT cycle_id FROM bid_cycles WHERE cycle_id IS NOT NULL)
    UNION ALL SELECT 'featured' AS table_name, 'primary_key' AS rule, feature_id AS row_id FROM featured WHERE feature_id IS NULL
    UNION ALL SELECT 'featured', 'primary_key', feature_id FROM featured WHERE feature_id IN (SELECT feature_id FROM featured GROUP BY feature_id HAVING count(*) > 1)
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE account_id IS NULL
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE bid_id IS NULL
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE cycle_id IS NULL
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE feature_id IS NULL
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE featured_date IS NULL
    UNION ALL SELECT 'featured', 'not_null', feature_id FROM featured WHERE winning_bid_amount IS NULL
    UNION ALL SELECT 'featured', 'reference', feature_id FROM featured WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'featured', 'reference', feature_id FROM featured WHERE cycle_id IS NOT NULL AND cycle_id NOT IN (SELECT cycle_id FROM bid_cycles WHERE cycle_id IS NOT NULL)
    UNION ALL SELECT 'featured', 'reference', feature_id FROM featured WHERE bid_id IS NOT NULL AND bid_id NOT IN (SELECT bid_id FROM bids WHERE bid_id IS NOT NULL)
    UNION ALL SELECT 'api_tokens' AS table_name, 'primary_key' AS rule, token_id AS row_id FROM api_tokens WHERE token_id IS NULL
    UNION ALL SELECT 'api_tokens', 'primary_key', token_id FROM api_tokens WHERE token_id IN (SELECT token_id FROM api_tokens GROUP BY token_id HAVING count(*) > 1)
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE created_at IS NULL
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE is_active IS NULL
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE permissions IS NULL
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE token_hash IS NULL
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE token_id IS NULL
    UNION ALL SELECT 'api_tokens', 'not_null', token_id FROM api_tokens WHERE token_name IS NULL
    UNION ALL SELECT 'api_tokens', 'length', token_id FROM api_tokens WHERE length(token_name) > 255
    UNION ALL SELECT 'api_tokens', 'length', token_id FROM api_tokens WHERE length(permissions) > 500
    UNION ALL SELECT 'api_tokens', 'reference', token_id FROM api_tokens WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'one_time_tokens' AS table_name, 'primary_key' AS rule, token_id AS row_id FROM one_time_tokens WHERE token_id IS NULL
    UNION ALL SELECT 'one_time_tokens', 'primary_key', token_id FROM one_time_tokens WHERE token_id IN (SELECT token_id FROM one_time_tokens GROUP BY token_id HAVING count(*) > 1)
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE account_id IS NULL
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE created_at IS NULL
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE expires_at IS NULL
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE kind IS NULL
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE token_hash IS NULL
    UNION ALL SELECT 'one_time_tokens', 'not_null', token_id FROM one_time_tokens WHERE token_id IS NULL
    UNION ALL SELECT 'one_time_tokens', 'reference', token_id FROM one_time_tokens WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'accounts', 'unique', account_id FROM accounts WHERE lower(email) IN (SELECT lower(email) FROM accounts WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1)
    UNION ALL SELECT 'profiles', 'unique', profile_id FROM profiles WHERE account_id IN (SELECT account_id FROM profiles WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)
    UNION ALL SELECT 'bid_cycles', 'unique', cycle_id FROM bid_cycles WHERE cycle_date IN (SELECT cycle_date FROM bid_cycles WHERE cycle_date IS NOT NULL GROUP BY cycle_date HAVING count(*) > 1)
    UNION ALL SELECT 'featured', 'unique', feature_id FROM featured WHERE featured_date IN (SELECT featured_date FROM featured WHERE featured_date IS NOT NULL GROUP BY featured_date HAVING count(*) > 1)
    UNION ALL SELECT 'api_tokens', 'unique', token_id FROM api_tokens WHERE token_hash IN (SELECT token_hash FROM api_tokens WHERE token_hash IS NOT NULL GROUP BY token_hash HAVING count(*) > 1)
    UNION ALL SELECT 'one_time_tokens', 'unique', token_id FROM one_time_tokens WHERE token_hash IN (SELECT token_hash FROM one_time_tokens WHERE token_hash IS NOT NULL GROUP BY token_hash HAVING count(*) > 1)
)
