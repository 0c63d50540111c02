-- Stay reports per user and area, all of the user's stays in the area pooled.
WITH r AS (SELECT DISTINCT * FROM reports),
n AS (
  SELECT *, lead(neighbourhood_id) OVER w AS n1, lead(neighbourhood_id, 2) OVER w AS n2,
         lag(neighbourhood_id) OVER w AS p1, lag(neighbourhood_id, 2) OVER w AS p2
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id))
SELECT user_id, neighbourhood_id, count(*) AS n FROM n
WHERE (neighbourhood_id = n1 AND neighbourhood_id = n2)
   OR (neighbourhood_id = p1 AND neighbourhood_id = n1)
   OR (neighbourhood_id = p1 AND neighbourhood_id = p2)
GROUP BY user_id, neighbourhood_id
