-- One row per map area with what names any of its registry ids.
WITH ids AS (
  SELECT id, CASE WHEN TRY_CAST(trim(osm_id) AS BIGINT) IS NULL THEN id ELSE min(id) OVER (PARTITION BY TRY_CAST(trim(osm_id) AS BIGINT)) END AS staying
  FROM neighbourhoods),
r AS (SELECT DISTINCT ON (id) * REPLACE (coalesce((SELECT staying FROM ids WHERE ids.id = neighbourhood_id), neighbourhood_id) AS neighbourhood_id) FROM reports),
s AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR neighbourhood_id IS NULL
                   OR lag(neighbourhood_id) OVER w IS NULL
                   OR neighbourhood_id <> lag(neighbourhood_id) OVER w THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
stays AS (
  SELECT any_value(neighbourhood_id) AS area FROM g WHERE neighbourhood_id IS NOT NULL GROUP BY user_id, run_id HAVING count(*) >= 3),
links AS (
  SELECT DISTINCT coalesce(p.staying, parent_id) AS parent_id, coalesce(c.staying, child_id) AS child_id
  FROM area_links LEFT JOIN ids p ON p.id = parent_id LEFT JOIN ids c ON c.id = child_id)
SELECT i.id, (SELECT coalesce(list(x.id ORDER BY x.id), []) FROM ids x WHERE x.staying = i.id AND x.id <> i.id) AS merged_ids,
       (SELECT count(*) FROM r WHERE neighbourhood_id = i.id) AS reports,
       (SELECT count(*) FROM stays WHERE area = i.id) AS stays,
       (SELECT count(*) FROM links WHERE parent_id = i.id AND child_id <> i.id) AS children,
       (SELECT count(*) FROM app_users u JOIN ids x ON x.id = u.last_location_id WHERE x.staying = i.id) AS accounts
FROM ids i WHERE i.id = i.staying
