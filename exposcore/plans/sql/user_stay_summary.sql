-- Per user: stays over all history, their total length, distinct areas and the longest.
WITH r AS (SELECT DISTINCT * FROM reports),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT user_id, any_value(neighbourhood_id) AS neighbourhood_id, count(*) AS reports
  FROM g WHERE neighbourhood_id IS NOT NULL GROUP BY user_id, run_id HAVING count(*) >= 3)
SELECT user_id, count(*) AS stays, CAST(sum(reports) AS BIGINT) AS stay_reports, count(DISTINCT neighbourhood_id) AS areas,
       max(reports) AS longest
FROM stays WHERE user_id IS NOT NULL GROUP BY user_id
