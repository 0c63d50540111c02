-- Distinct polygon rows whose rings are all closed with at least four points, with the box of the shell.
WITH p AS (SELECT DISTINCT ON (osm_id, part) * FROM osm_polygons)
SELECT *, list_min(list_transform(rings[1], lambda q: q.x)) AS xmin, list_min(list_transform(rings[1], lambda q: q.y)) AS ymin,
       list_max(list_transform(rings[1], lambda q: q.x)) AS xmax, list_max(list_transform(rings[1], lambda q: q.y)) AS ymax
FROM p
WHERE len(rings) > 0
  AND list_bool_and(list_transform(rings, lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y))
