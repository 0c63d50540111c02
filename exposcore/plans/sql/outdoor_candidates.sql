-- Polygon rows matching the outdoor tag rules, as applied and as corrected.
WITH p AS (SELECT DISTINCT ON (osm_id, part) * FROM osm_polygons),
t AS (
  SELECT osm_id, part,
    building IS NULL AND boundary IS NULL AND (
      coalesce(leisure IN ('park', 'beach_resort', 'dog_park', 'fishing', 'garden', 'marina', 'golf_course',
        'miniature_golf', 'nature_reserve', 'outdoor_seating', 'pitch', 'playground', 'resort', 'slipway',
        'sports_centre', 'sports_center', 'stadium', 'summer_camp', 'swimming_area', 'track', 'picinc', 'picnic_site'), false)
      OR coalesce(area = 'yes', false) OR coalesce(place IN ('farm', 'square'), false)
      OR coalesce(tourism IN ('camp_pitch', 'camp_site', 'caravan_site', 'picnic_site', 'theme_park', 'zoo'), false)
      OR coalesce(landuse IN ('farmland', 'farmyard', 'flowerbed', 'forest', 'meadow', 'orcahrd', 'vineyard',
        'aquaculture', 'basin', 'resevoir', 'salt_pond', 'grass', 'plant_nursery', 'recreation_ground', 'religious',
        'village_green', 'winter_sports'), false)
      OR coalesce(starts_with(landuse, 'greenfield'), false)
      OR "natural" IS NOT NULL) AS reference,
    building IS NULL AND boundary IS NULL AND (
      coalesce(leisure IN ('park', 'beach_resort', 'dog_park', 'fishing', 'garden', 'marina', 'golf_course',
        'miniature_golf', 'nature_reserve', 'outdoor_seating', 'pitch', 'playground', 'resort', 'slipway',
        'sports_centre', 'sports_center', 'stadium', 'summer_camp', 'swimming_area', 'track', 'picinc', 'picnic_site',
        'allotments', 'picnic'), false)
      OR coalesce(area = 'yes', false) OR coalesce(place IN ('farm', 'square'), false)
      OR coalesce(tourism IN ('camp_pitch', 'camp_site', 'caravan_site', 'picnic_site', 'theme_park', 'zoo'), false)
      OR coalesce(landuse IN ('farmland', 'farmyard', 'flowerbed', 'forest', 'meadow', 'orchard', 'vineyard',
        'aquaculture', 'basin', 'reservoir', 'salt_pond', 'grass', 'plant_nursery', 'recreation_ground', 'religious',
        'village_green', 'winter_sports', 'greenfield'), false)
      OR "natural" IS NOT NULL) AS documented
  FROM p)
SELECT * FROM t WHERE reference OR documented
