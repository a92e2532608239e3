-- Weekly HR-zone seconds and easy/hard shares against each athlete's easy-zone limit, 16 weeks before 2024-12-30.
WITH lim AS (
  SELECT athlete_id,
         CAST(greatest(1, least(5, trunc(CAST(json_extract(settings, '$.easy_zone_max') AS DOUBLE)))) AS INTEGER) AS n
  FROM target_settings
  WHERE json_valid(settings) AND json_type(settings, '$.easy_zone_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
z AS (
  SELECT athlete_id, CAST(date_trunc('week', start_time_local) AS DATE) AS week,
         sum(coalesce(hr_z1_s, 0)) AS z1_s, sum(coalesce(hr_z2_s, 0)) AS z2_s, sum(coalesce(hr_z3_s, 0)) AS z3_s,
         sum(coalesce(hr_z4_s, 0)) AS z4_s, sum(coalesce(hr_z5_s, 0)) AS z5_s
  FROM activities WHERE start_time_local >= TIMESTAMP '2024-12-30' - INTERVAL 112 DAY GROUP BY 1, 2),
t AS (
  SELECT z.*, z1_s + z2_s + z3_s + z4_s + z5_s AS total_s, coalesce(l.n, 2) AS n
  FROM z LEFT JOIN lim l USING (athlete_id)),
e AS (
  SELECT *, CASE WHEN total_s <> 0 THEN CAST(printf('%.1f', (z1_s + CASE WHEN n >= 2 THEN z2_s ELSE 0 END
         + CASE WHEN n >= 3 THEN z3_s ELSE 0 END + CASE WHEN n >= 4 THEN z4_s ELSE 0 END
         + CASE WHEN n >= 5 THEN z5_s ELSE 0 END) / total_s * 100) AS DOUBLE) END AS easy_pct
  FROM t)
SELECT athlete_id, week, z1_s, z2_s, z3_s, z4_s, z5_s, total_s, easy_pct,
       CAST(printf('%.1f', 100 - easy_pct) AS DOUBLE) AS hard_pct
FROM e
