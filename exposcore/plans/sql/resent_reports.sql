-- Groups of reports with the same user, time, area and position under different ids.
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT min(id) AS first_id, user_id, ts, neighbourhood_id, longitude, latitude, count(*) AS copies
FROM r GROUP BY user_id, ts, neighbourhood_id, longitude, latitude HAVING count(*) >= 2
