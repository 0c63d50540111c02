-- Per account that wants notices and day, the area with the highest severity its user stayed in.
WITH r AS (SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE ts IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id, date ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id, date ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT user_id, date, any_value(neighbourhood_id) AS area, floor(100 * (pow(count(*) - 3, 0.25) + 1) + 0.5) AS w
  FROM g WHERE neighbourhood_id IS NOT NULL
  GROUP BY user_id, date, run_id HAVING count(*) >= 3),
severity AS (
  SELECT area, date, name, floor(sum(w) * any_value(ratio) + 0.5) / 100 AS severity
  FROM stays JOIN neighbourhoods nb ON nb.id = area WHERE ratio IS NOT NULL
  GROUP BY area, date, name),
visits AS (
  SELECT DISTINCT user_id, stays.date, stays.area, name, severity
  FROM stays JOIN severity USING (area, date)
  WHERE user_id IN (SELECT id FROM app_users WHERE json_valid(settings) AND json_type(settings, '$.notify') = 'BOOLEAN' AND json_extract_string(settings, '$.notify') = 'true')),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, date) AS areas, row_number() OVER (PARTITION BY user_id, date ORDER BY severity DESC, area) AS place
  FROM visits)
SELECT user_id, date, areas, area AS neighbourhood_id, name, least(severity, 10.0) AS score
FROM ranked WHERE place = 1
