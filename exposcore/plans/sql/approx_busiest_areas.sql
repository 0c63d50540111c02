-- Areas receiving at least 1% of all located reports, with their exact share.
WITH r AS (SELECT DISTINCT id, neighbourhood_id FROM reports WHERE neighbourhood_id IS NOT NULL),
c AS (SELECT neighbourhood_id, count(*) AS n FROM r GROUP BY neighbourhood_id)
SELECT neighbourhood_id, CAST(n AS DOUBLE) / (SELECT CAST(sum(n) AS DOUBLE) FROM c) AS share FROM c
WHERE CAST(n AS DOUBLE) / (SELECT CAST(sum(n) AS DOUBLE) FROM c) >= 0.01
