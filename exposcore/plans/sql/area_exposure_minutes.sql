-- Minutes spent in stays per area and day, with the number of stays and users.
WITH r AS (SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE ts IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id, date ORDER BY ts, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id, date ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT user_id, date, any_value(neighbourhood_id) AS neighbourhood_id,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6 AS minutes
  FROM g WHERE neighbourhood_id IS NOT NULL
  GROUP BY user_id, date, run_id HAVING count(*) >= 3)
SELECT neighbourhood_id, date, sum(minutes) AS stay_minutes, count(*) AS stays,
       count(DISTINCT coalesce(CAST(user_id AS VARCHAR), 'null user')) AS users
FROM stays GROUP BY neighbourhood_id, date
