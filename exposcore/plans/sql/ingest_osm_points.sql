-- Distinct map points marked as points of interest or not.
SELECT DISTINCT *, (amenity IS NOT NULL OR shop IS NOT NULL OR leisure IS NOT NULL OR office IS NOT NULL
  OR tourism IS NOT NULL OR sport IS NOT NULL OR religion IS NOT NULL OR historic IS NOT NULL) AS is_poi
FROM osm_points
