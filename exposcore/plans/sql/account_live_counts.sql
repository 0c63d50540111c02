-- Accounts whose last known area is each registered area.
SELECT n.id AS neighbourhood_id, count(u.id) AS live_count
FROM neighbourhoods n LEFT JOIN app_users u ON u.last_location_id = n.id
GROUP BY n.id
