-- The 25 newest runs, rides and swims per athlete lacking details, by UTC start, with the full pending count.
WITH p AS (
  SELECT * FROM activities
  WHERE NOT details_synced AND type_key IN (
    'running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running',
    'cycling', 'road_biking', 'gravel_cycling', 'indoor_cycling', 'virtual_ride', 'mountain_biking',
    'lap_swimming', 'open_water_swimming')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_utc DESC NULLS LAST, activity_id DESC) AS rk,
         count(*) OVER (PARTITION BY athlete_id) AS pending_total
  FROM p)
SELECT athlete_id, activity_id, start_time_utc, CAST(rk AS INTEGER) AS rank, pending_total FROM r WHERE rk <= 25
