-- Every stored sample (every = 1) with the chart columns.
SELECT activity_id, athlete_id, elapsed_s, distance_m, hr, speed_ms, gas_ms, power_w, cadence_spm, vertical_osc_cm,
       gct_ms, vertical_ratio, stride_len_cm, elevation_m
FROM activity_samples
