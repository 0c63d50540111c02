-- Maximal runs of three or more consecutive reports of one user in one non-null area.
WITH r AS (SELECT DISTINCT * FROM reports),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s)
SELECT arg_min(id, pos) AS first_id, user_id, any_value(neighbourhood_id) AS neighbourhood_id,
       arg_min_null(ts, pos) AS start_ts, arg_max_null(ts, pos) AS end_ts, count(*) AS reports
FROM g WHERE neighbourhood_id IS NOT NULL
GROUP BY user_id, run_id HAVING count(*) >= 3
