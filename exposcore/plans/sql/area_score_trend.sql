-- Change of each area's documented daily score since its previous scored day.
WITH r AS (SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE ts IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id, date ORDER BY ts, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id, date ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT user_id, date, any_value(neighbourhood_id) AS neighbourhood_id, count(*) AS reports
  FROM g WHERE neighbourhood_id IS NOT NULL
  GROUP BY user_id, date, run_id HAVING count(*) >= 3),
t AS (
  SELECT neighbourhood_id, date, CAST(sum(floor(100 * (pow(reports - 3, 0.25) + 1) + 0.5)) AS BIGINT) AS th
  FROM stays GROUP BY neighbourhood_id, date),
daily AS (
  SELECT t.neighbourhood_id, t.date,
         CASE WHEN floor(t.th * nb.ratio + 0.5) / 100 > 10 THEN 10.0 ELSE floor(t.th * nb.ratio + 0.5) / 100 END AS score
  FROM t JOIN neighbourhoods nb ON nb.id = t.neighbourhood_id)
SELECT neighbourhood_id, date, score, lag(date) OVER w AS prev_date, score - lag(score) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY neighbourhood_id ORDER BY date)
