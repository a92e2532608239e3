-- One row per athlete and Monday week (16 weeks before 2024-12-30) with each sport's duration.
WITH a AS (
  SELECT athlete_id, CAST(date_trunc('week', start_time_local) AS DATE) AS week, duration_s, CASE
         WHEN type_key IS NULL THEN 'unknown'
         WHEN type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running') THEN 'run'
         WHEN type_key IN ('cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking') THEN 'ride'
         WHEN type_key IN ('lap_swimming', 'open_water_swimming') THEN 'swim'
         WHEN type_key = 'strength_training' THEN 'strength'
         WHEN type_key IN ('walking', 'hiking') THEN 'walk'
         WHEN type_key IN ('mobility', 'yoga', 'pilates') THEN 'mobility'
         ELSE 'other' END AS sport
  FROM activities WHERE start_time_local >= TIMESTAMP '2024-12-30' - INTERVAL 112 DAY)
SELECT athlete_id, week,
       sum(duration_s) FILTER (WHERE sport = 'run') AS run,
       sum(duration_s) FILTER (WHERE sport = 'ride') AS ride,
       sum(duration_s) FILTER (WHERE sport = 'swim') AS swim,
       sum(duration_s) FILTER (WHERE sport = 'strength') AS strength,
       sum(duration_s) FILTER (WHERE sport = 'walk') AS walk,
       sum(duration_s) FILTER (WHERE sport = 'mobility') AS mobility,
       sum(duration_s) FILTER (WHERE sport = 'other') AS other
FROM a GROUP BY 1, 2
