-- Weekly running totals, ratio-of-sums pace and duration-weighted HR, 16 weeks before 2024-12-30.
WITH r AS (
  SELECT * FROM activities
  WHERE start_time_local >= TIMESTAMP '2024-12-30' - INTERVAL 112 DAY
    AND type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running')),
g AS (
  SELECT athlete_id, CAST(date_trunc('week', start_time_local) AS DATE) AS week, count(*) AS runs,
         sum(distance_m) AS distance_m, sum(duration_s) AS duration_s,
         sum(duration_s * coalesce(avg_hr, 0)) AS hr_time,
         sum(CASE WHEN avg_hr IS NOT NULL THEN duration_s END) AS hr_dur,
         sum(coalesce(hr_z1_s, 0)) AS z1_s, sum(coalesce(hr_z2_s, 0)) AS z2_s, sum(coalesce(hr_z3_s, 0)) AS z3_s,
         sum(coalesce(hr_z4_s, 0)) AS z4_s, sum(coalesce(hr_z5_s, 0)) AS z5_s
  FROM r GROUP BY 1, 2)
SELECT athlete_id, week, runs, distance_m, duration_s,
       CASE WHEN distance_m / 1000 <> 0 THEN duration_s / (distance_m / 1000) END AS pace_s_per_km,
       CASE WHEN hr_dur <> 0 THEN hr_time / hr_dur END AS avg_hr,
       z1_s, z2_s, z3_s, z4_s, z5_s
FROM g
