-- The 200 newest swims per athlete, numbered from the oldest, with pace per 100 m.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_local DESC NULLS LAST, activity_id DESC) AS rk
  FROM activities WHERE type_key IN ('lap_swimming', 'open_water_swimming')),
k AS (SELECT *, count(*) OVER (PARTITION BY athlete_id) AS n FROM r WHERE rk <= 200)
SELECT athlete_id, activity_id, CAST(n - rk + 1 AS INTEGER) AS position, name, start_time_local, distance_m, duration_s,
       moving_duration_s, avg_hr, pool_length_m, active_lengths, avg_swolf, avg_strokes_per_length, avg_swim_cadence,
       total_strokes, fastest_100m_s, training_load,
       CASE WHEN distance_m > 0 THEN CAST(printf('%.1f', duration_s / distance_m * 100) AS DOUBLE) END AS pace_per_100m_s
FROM k
