-- Reports naming an area id the registry does not hold.
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT neighbourhood_id, count(*) AS reports, count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE neighbourhood_id IS NOT NULL AND neighbourhood_id NOT IN (SELECT id FROM neighbourhoods)
GROUP BY neighbourhood_id
