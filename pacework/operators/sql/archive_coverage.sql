-- Per athlete, the date extent and counts of the raw archive (newest usable fetch per key).
WITH f AS (
  SELECT * FROM payloads
  WHERE error IS NULL AND payload IS NOT NULL AND json_valid(payload)
    AND source IN ('activity_summary', 'activity', 'activity_details', 'activity_splits', 'user_summary', 'hrv',
                   'sleep', 'stress', 'training_status', 'training_readiness', 'max_metrics', 'body_battery_events',
                   'hr_zones', 'cycling_ftp', 'lactate_threshold', 'race_predictions', 'user_profile')
    AND CASE
          WHEN source IN ('activity_summary', 'activity', 'activity_details', 'activity_splits') THEN regexp_full_match(entity_key, '[0-9]+')
          WHEN source IN ('hr_zones', 'cycling_ftp', 'lactate_threshold', 'race_predictions', 'user_profile') THEN entity_key = 'latest'
          ELSE regexp_full_match(entity_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(entity_key AS DATE) IS NOT NULL
        END
    AND NOT (json_type(payload) = 'NULL'
             OR (json_type(payload) = 'OBJECT' AND json_keys(payload) = [])
             OR (json_type(payload) = 'ARRAY' AND json_array_length(payload) = 0))),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, source, entity_key ORDER BY fetched_at DESC, seq DESC) AS rk FROM f)
  WHERE rk = 1),
ids AS (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM a),
g AS (
  SELECT athlete_id, min(ref_date) AS first_date, max(ref_date) AS last_date,
         count(*) FILTER (WHERE source = 'activity_summary') AS summaries,
         count(DISTINCT ref_date) AS distinct_dates, count(*) AS payloads
  FROM a GROUP BY 1)
SELECT i.athlete_id, first_date, last_date, coalesce(summaries, 0) AS summaries,
       coalesce(distinct_dates, 0) AS distinct_dates, coalesce(payloads, 0) AS payloads
FROM ids i LEFT JOIN g USING (athlete_id)
