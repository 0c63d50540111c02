-- Users who send reports but have no account row.
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT user_id, count(*) AS reports, max(ts) AS last_ts
FROM r WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
GROUP BY user_id
