-- Daily load on a gap-free calendar with 7/28-day windows, as of 2024-12-30, 120 days.
WITH ids AS (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM activities),
first_day AS (SELECT athlete_id, min(CAST(start_time_local AS DATE)) AS first_day FROM activities GROUP BY 1),
bounds AS (
  SELECT i.athlete_id,
         CASE WHEN f.first_day IS NULL THEN DATE '2024-12-30'
              ELSE greatest(f.first_day, CAST(DATE '2024-12-30' - INTERVAL 120 DAY AS DATE)) END AS start_day
  FROM ids i LEFT JOIN first_day f USING (athlete_id)),
cal AS (
  SELECT athlete_id, CAST(d AS DATE) AS date
  FROM bounds, generate_series(CAST(start_day AS TIMESTAMP), TIMESTAMP '2024-12-30', INTERVAL 1 DAY) t(d)
  WHERE start_day <= DATE '2024-12-30'),
daily AS (
  SELECT athlete_id, CAST(start_time_local AS DATE) AS date, sum(coalesce(training_load, 0)) AS load
  FROM activities GROUP BY 1, 2),
spine AS (
  SELECT c.athlete_id, c.date, CAST(coalesce(d.load, 0) AS DOUBLE) AS load
  FROM cal c LEFT JOIN daily d USING (athlete_id, date)),
w AS (
  SELECT *,
         sum(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS acute_load,
         sum(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) / 4 AS chronic_load
  FROM spine)
SELECT athlete_id, date, load, acute_load, chronic_load,
       CASE WHEN chronic_load <> 0 THEN CAST(printf('%.2f', acute_load / chronic_load) AS DOUBLE) END AS acwr
FROM w
