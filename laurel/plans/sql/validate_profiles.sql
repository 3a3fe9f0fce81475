-- Profiles with a biography over 5000 characters (trimmed) or a link that is not a URL.
SELECT profile_id, errors FROM (
    SELECT profile_id,
           list_filter([
               CASE WHEN length(regexp_replace(biography, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) > 5000 THEN 'biography_too_long' END,
               CASE WHEN linkedin_url <> '' AND NOT regexp_matches(linkedin_url, '^(https?://)?([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}(:[0-9]{1,5})?([/?#][^\s\x0B]*)?$') THEN 'linkedin_url_invalid' END
           ], lambda x: x IS NOT NULL) AS errors
    FROM profiles
) WHERE len(errors) > 0
