-- Sessions, duration, distance and load per Monday week and sport over the 16 weeks before 2024-12-30.
WITH a AS (
  SELECT *, CASE
         WHEN type_key IS NULL THEN 'unknown'
         WHEN type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running') THEN 'run'
         WHEN type_key IN ('cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking') THEN 'ride'
         WHEN type_key IN ('lap_swimming', 'open_water_swimming') THEN 'swim'
         WHEN type_key = 'strength_training' THEN 'strength'
         WHEN type_key IN ('walking', 'hiking') THEN 'walk'
         WHEN type_key IN ('mobility', 'yoga', 'pilates') THEN 'mobility'
         ELSE 'other' END AS sport
  FROM activities
  WHERE start_time_local >= TIMESTAMP '2024-12-30' - INTERVAL 112 DAY)
SELECT athlete_id, CAST(date_trunc('week', start_time_local) AS DATE) AS week, sport,
       count(*) AS sessions, sum(duration_s) AS duration_s, sum(distance_m) AS distance_m,
       CAST(sum(coalesce(training_load, 0)) AS DOUBLE) AS training_load
FROM a GROUP BY 1, 2, 3
