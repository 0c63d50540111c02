-- Per user and week, the area holding most of the user's night reports (22:00-06:00), at least 8 of them.
WITH r AS (SELECT DISTINCT * FROM reports WHERE ts IS NOT NULL AND neighbourhood_id IS NOT NULL
           AND (hour(ts) >= 22 OR hour(ts) < 6)),
c AS (SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS week, neighbourhood_id, count(*) AS n FROM r GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id, week ORDER BY n DESC, neighbourhood_id) AS rk FROM c)
SELECT user_id, week, neighbourhood_id AS home_id FROM b WHERE rk = 1 AND n >= 8
