-- Neighbouring reports of every distinct report, per user, by ts (nulls first) then id.
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT id, user_id, neighbourhood_id, ts,
       lead(neighbourhood_id) OVER w AS next_area,
       lead(neighbourhood_id, 2) OVER w AS second_next_area,
       lag(neighbourhood_id) OVER w AS prev_area,
       lag(neighbourhood_id, 2) OVER w AS second_prev_area,
       lead(ts) OVER w AS next_ts,
       lag(ts) OVER w AS prev_ts
FROM r
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, id)
