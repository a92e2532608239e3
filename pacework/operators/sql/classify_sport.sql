-- Sport family of every stored activity (exact type-key match).
SELECT activity_id, athlete_id, type_key,
       CASE
         WHEN type_key IS NULL THEN 'unknown'
         WHEN type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running') THEN 'run'
         WHEN type_key IN ('cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking') THEN 'ride'
         WHEN type_key IN ('lap_swimming', 'open_water_swimming') THEN 'swim'
         WHEN type_key = 'strength_training' THEN 'strength'
         WHEN type_key IN ('walking', 'hiking') THEN 'walk'
         WHEN type_key IN ('mobility', 'yoga', 'pilates') THEN 'mobility'
         ELSE 'other'
       END AS sport
FROM activities
