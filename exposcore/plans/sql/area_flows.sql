-- Per day, from one stay of a user to their next one in another area.
WITH r AS (SELECT DISTINCT * FROM reports WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT user_id, any_value(neighbourhood_id) AS area, min(ts) AS start_ts, arg_min(id, pos) AS first_id
  FROM g WHERE neighbourhood_id IS NOT NULL
  GROUP BY user_id, run_id HAVING count(*) >= 3),
moves AS (
  SELECT CAST(start_ts AS DATE) AS date, lag(area) OVER (PARTITION BY user_id ORDER BY start_ts, first_id) AS from_area, area AS to_area, user_id
  FROM stays)
SELECT date, from_area, to_area, count(*) AS trips, count(DISTINCT user_id) AS users
FROM moves WHERE from_area <> to_area
GROUP BY date, from_area, to_area
