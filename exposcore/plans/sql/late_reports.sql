-- Reports that arrived after a later-timed report of the same user.
WITH r AS (SELECT DISTINCT * FROM reports WHERE user_id IS NOT NULL AND ts IS NOT NULL),
m AS (
  SELECT id, user_id, ts,
         max(ts) OVER (PARTITION BY user_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r)
SELECT id, user_id, ts, (epoch_us(seen) - epoch_us(ts)) / 1e6 AS behind_seconds FROM m WHERE seen > ts
