-- Pooled, collapsed scores per registered area and calendar day, stays cut at midnight.
WITH r AS (SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE ts IS NOT NULL),
n AS (
  SELECT *, lead(neighbourhood_id) OVER w AS n1, lead(neighbourhood_id, 2) OVER w AS n2,
         lag(neighbourhood_id) OVER w AS p1, lag(neighbourhood_id, 2) OVER w AS p2
  FROM r WINDOW w AS (PARTITION BY user_id, date ORDER BY ts, id)),
c AS (
  SELECT user_id, neighbourhood_id, date, count(*) AS n FROM n
  WHERE (neighbourhood_id = n1 AND neighbourhood_id = n2)
     OR (neighbourhood_id = p1 AND neighbourhood_id = n1)
     OR (neighbourhood_id = p1 AND neighbourhood_id = p2)
  GROUP BY user_id, neighbourhood_id, date),
w AS (SELECT DISTINCT neighbourhood_id, date, CAST(floor(100 * (pow(n - 3, 0.25) + 1) + 0.5) AS BIGINT) AS wh FROM c)
SELECT w.neighbourhood_id, w.date, floor(CAST(sum(w.wh) AS BIGINT) * nb.ratio + 0.5) / 100 AS score
FROM w JOIN neighbourhoods nb ON nb.id = w.neighbourhood_id
GROUP BY w.neighbourhood_id, w.date, nb.ratio
