-- Per user and day: reports, share of 96, gaps over an hour and the longest gap in minutes.
WITH r AS (SELECT DISTINCT * FROM reports WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT user_id, CAST(ts AS DATE) AS date,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, CAST(ts AS DATE) ORDER BY ts, id))) / 60e6 AS gap
  FROM r)
SELECT user_id, date, count(*) AS reports, CAST(count(*) AS DOUBLE) / 96 AS coverage,
       count(*) FILTER (WHERE gap > 60) AS gaps_over_hour, coalesce(max(gap), 0.0) AS max_gap_minutes
FROM g GROUP BY user_id, date
