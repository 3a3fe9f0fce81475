-- Employment entries missing employer or title, or with a description over 2000 characters.
SELECT entry_id, errors FROM (
    SELECT entry_id,
           list_filter([
               CASE WHEN employer_name IS NULL OR regexp_replace(employer_name, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'employer_required' END,
               CASE WHEN job_title IS NULL OR regexp_replace(job_title, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'title_required' END,
               CASE WHEN length(regexp_replace(description, '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) > 2000 THEN 'description_too_long' END
           ], lambda x: x IS NOT NULL) AS errors
    FROM employment
) WHERE len(errors) > 0
