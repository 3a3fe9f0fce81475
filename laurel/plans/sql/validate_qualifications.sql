-- Section entries with a missing name or a link that is not a URL.
SELECT entry_id, section, errors FROM (
    SELECT entry_id, section,
           list_filter([
               CASE WHEN title IS NULL OR regexp_replace(title, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'title_required' END,
               CASE WHEN url <> '' AND NOT regexp_matches(url, '^(https?://)?([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}(:[0-9]{1,5})?([/?#][^\s\x0B]*)?$') THEN 'url_invalid' END
           ], lambda x: x IS NOT NULL) AS errors
    FROM qualifications
) WHERE len(errors) > 0
