-- Each typed form email with the account it names, ignoring case and accents.
WITH keys AS (SELECT DISTINCT form_email FROM web_requests WHERE form_email IS NOT NULL)
SELECT k.form_email, min(a.account_id) IS NOT NULL AS found, min(a.account_id) AS account_id
FROM keys k
LEFT JOIN accounts a ON lower(strip_accents(a.email)) = lower(strip_accents(k.form_email))
GROUP BY k.form_email
