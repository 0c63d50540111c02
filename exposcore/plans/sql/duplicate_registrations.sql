-- Map ids registered under more than one registry id.
WITH n AS (SELECT *, try_cast(trim(osm_id) AS BIGINT) AS osm, trim(name) AS tname FROM neighbourhoods)
SELECT osm AS osm_id, count(*) AS registrations, list_sort(list(id)) AS ids,
       (count(DISTINCT tname) > 1 OR (count(tname) > 0 AND count(tname) < count(*))) AS names_differ
FROM n WHERE osm IS NOT NULL GROUP BY osm HAVING count(*) >= 2
