-- Accounts breaking the registration rules on the alumni.example domain.
SELECT account_id, errors FROM (
    SELECT account_id,
           list_filter([
               CASE WHEN full_name <> regexp_replace(full_name, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') THEN 'name_untrimmed' END,
               CASE WHEN regexp_replace(full_name, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'name_required' END,
               CASE WHEN regexp_matches(full_name, '[<>"]')
                      OR strpos(regexp_replace(full_name, '&([A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);', '', 'g'), '&') > 0
                    THEN 'name_unescaped' END,
               CASE WHEN NOT regexp_matches(email, '^[^\s\x0B@]+@[^\s\x0B@]+\.[^\s\x0B@]+$') THEN 'email_invalid' END,
               CASE WHEN email <> lower(email) THEN 'email_not_normalised' END,
               CASE WHEN NOT ends_with(email, '@alumni.example') THEN 'email_domain' END
           ], lambda x: x IS NOT NULL) AS errors
    FROM accounts
) WHERE len(errors) > 0
