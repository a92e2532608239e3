-- Newest run, ride, pool swim and open-water swim per athlete (indoor running is not a run here).
WITH d AS (
  SELECT *, CASE
      WHEN type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running') THEN 'run'
      WHEN type_key IN ('cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking') THEN 'ride'
      WHEN type_key = 'lap_swimming' THEN 'pool_swim'
      WHEN type_key = 'open_water_swimming' THEN 'open_water' END AS discipline
  FROM activities),
r AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, discipline ORDER BY start_time_local DESC NULLS LAST, activity_id DESC) AS rk
  FROM d WHERE discipline IS NOT NULL)
SELECT athlete_id, discipline, activity_id, type_key, start_time_local FROM r WHERE rk = 1
