WITH n AS (@extract_notices)
SELECT code, max(notified_on) AS notified_on, count(*) AS notices
FROM n WHERE code IS NOT NULL AND notified_on IS NOT NULL GROUP BY code
