-- Activities per exact type key in the 365 days before 2024-12-30, ranked most common first.
WITH g AS (
  SELECT athlete_id, type_key, count(*) AS activities FROM activities
  WHERE start_time_local >= TIMESTAMP '2024-12-30' - INTERVAL 365 DAY GROUP BY 1, 2)
SELECT athlete_id, type_key, activities,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY activities DESC, type_key ASC NULLS LAST) AS INTEGER) AS rank
FROM g
