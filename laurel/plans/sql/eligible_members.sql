-- Profiles whose account is verified and active.
SELECT p.profile_id, p.account_id, a.full_name, a.email
FROM profiles p
JOIN accounts a ON a.account_id = p.account_id
WHERE a.is_verified AND a.is_active
