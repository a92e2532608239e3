-- Aerobic decoupling of every run with stored samples: speed per heartbeat, first half versus second.
WITH runs AS (
  SELECT activity_id FROM activities
  WHERE type_key IN ('running', 'trail_running', 'treadmill_running', 'track_running', 'indoor_running')),
s AS (
  SELECT x.activity_id, x.athlete_id, x.elapsed_s, x.hr,
         CASE WHEN x.gas_ms IS NOT NULL AND x.gas_ms <> 0 THEN x.gas_ms ELSE x.speed_ms END AS speed
  FROM activity_samples x JOIN runs USING (activity_id)),
k AS (
  SELECT *, coalesce(hr > 90 AND speed > 0.5, false) AS keep FROM s),
b AS (
  SELECT *, min(CASE WHEN keep THEN elapsed_s END) OVER (PARTITION BY activity_id) AS lo,
            max(CASE WHEN keep THEN elapsed_s END) OVER (PARTITION BY activity_id) AS hi
  FROM k),
g AS (
  SELECT activity_id, athlete_id, count(*) FILTER (WHERE keep) AS n, any_value(lo) AS lo, any_value(hi) AS hi,
         count(*) FILTER (WHERE keep AND elapsed_s <= lo + (hi - lo) / 2) AS n1,
         count(*) FILTER (WHERE keep AND elapsed_s > lo + (hi - lo) / 2) AS n2,
         avg(speed) FILTER (WHERE keep AND elapsed_s <= lo + (hi - lo) / 2)
           / avg(hr) FILTER (WHERE keep AND elapsed_s <= lo + (hi - lo) / 2) AS ef1,
         avg(speed) FILTER (WHERE keep AND elapsed_s > lo + (hi - lo) / 2)
           / avg(hr) FILTER (WHERE keep AND elapsed_s > lo + (hi - lo) / 2) AS ef2
  FROM b GROUP BY 1, 2)
SELECT activity_id, athlete_id,
       CASE WHEN n >= 60 AND hi - lo >= 1200 AND n1 >= 30 AND n2 >= 30 AND ef1 <> 0
            THEN CAST(printf('%.2f', (ef1 - ef2) / ef1 * 100) AS DOUBLE) END AS aerobic_decoupling_pct
FROM g
