-- Areas and days with stays of users who have no account, and the score without them.
WITH r AS (SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE ts IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id, date ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id, date ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT date, any_value(neighbourhood_id) AS area, floor(100 * (pow(count(*) - 3, 0.25) + 1) + 0.5) AS w,
         user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users) AS gone
  FROM g WHERE neighbourhood_id IS NOT NULL
  GROUP BY user_id, date, run_id HAVING count(*) >= 3)
SELECT area AS neighbourhood_id, date, count(*) FILTER (gone) AS erased_stays, count(*) FILTER (NOT gone) AS remaining_stays,
       CASE WHEN floor(sum(w) FILTER (NOT gone) * any_value(ratio) + 0.5) / 100 > 10 THEN 10.0
            ELSE floor(sum(w) FILTER (NOT gone) * any_value(ratio) + 0.5) / 100 END AS score
FROM stays JOIN neighbourhoods nb ON nb.id = area
GROUP BY area, date HAVING count(*) FILTER (gone) > 0
