-- The featured-graduate document of every feature date.
WITH q AS (
    SELECT profile_id,
           list(struct_pack(entry_id := entry_id, title := title, issuer := issuer, url := url, completion_date := completion_date)
                ORDER BY entry_id) FILTER (WHERE section = 'degree') AS degrees,
           list(struct_pack(entry_id := entry_id, title := title, issuer := issuer, url := url, completion_date := completion_date)
                ORDER BY entry_id) FILTER (WHERE section = 'certification') AS certifications,
           list(struct_pack(entry_id := entry_id, title := title, issuer := issuer, url := url, completion_date := completion_date)
                ORDER BY entry_id) FILTER (WHERE section = 'licence') AS licences,
           list(struct_pack(entry_id := entry_id, title := title, issuer := issuer, url := url, completion_date := completion_date)
                ORDER BY entry_id) FILTER (WHERE section = 'short_course') AS short_courses
    FROM qualifications GROUP BY profile_id
), e AS (
    SELECT profile_id,
           list(struct_pack(entry_id := entry_id, employer_name := employer_name, job_title := job_title,
                            start_date := start_date, end_date := end_date, is_current_role := is_current_role,
                            description := description)
                ORDER BY start_date DESC NULLS LAST, entry_id DESC) AS employment
    FROM employment GROUP BY profile_id
)
SELECT f.feature_id AS id, f.account_id, f.featured_date, a.full_name, a.email, p.biography, p.linkedin_url,
       CASE WHEN p.profile_image_path IS NOT NULL THEN '/' || p.profile_image_path END AS profile_image_url,
       f.winning_bid_amount,
       coalesce(q.degrees, []) AS degrees, coalesce(q.certifications, []) AS certifications,
       coalesce(q.licences, []) AS licences, coalesce(q.short_courses, []) AS short_courses,
       coalesce(e.employment, []) AS employment
FROM featured f
JOIN accounts a ON a.account_id = f.account_id
LEFT JOIN profiles p ON p.account_id = f.account_id
LEFT JOIN q ON q.profile_id = p.profile_id
LEFT JOIN e ON e.profile_id = p.profile_id
