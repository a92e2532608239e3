-- The 100 newest activities per athlete by local start (ties: higher id first, NULL starts last).
WITH a AS (
  SELECT *, CASE
         WHEN type_key IS NULL THEN 'unknown'
         WHEN type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running') THEN 'run'
         WHEN type_key IN ('cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking') THEN 'ride'
         WHEN type_key IN ('lap_swimming', 'open_water_swimming') THEN 'swim'
         WHEN type_key = 'strength_training' THEN 'strength'
         WHEN type_key IN ('walking', 'hiking') THEN 'walk'
         WHEN type_key IN ('mobility', 'yoga', 'pilates') THEN 'mobility'
         ELSE 'other' END AS sport,
         row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_local DESC NULLS LAST, activity_id DESC) AS rank
  FROM activities)
SELECT athlete_id, activity_id, CAST(rank AS INTEGER) AS rank, name, type_key, sport, start_time_local, duration_s,
       distance_m, avg_hr, training_load, details_synced
FROM a WHERE rank <= 100
