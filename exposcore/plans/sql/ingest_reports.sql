-- Distinct reports that have a user and a time, with their calendar date.
SELECT DISTINCT *, CAST(ts AS DATE) AS date FROM reports WHERE user_id IS NOT NULL AND ts IS NOT NULL
