-- The five archived current-state payloads of every athlete with anything archived.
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
ids AS (SELECT DISTINCT athlete_id FROM a)
SELECT i.athlete_id,
       max(payload) FILTER (WHERE source = 'hr_zones' AND entity_key = 'latest') AS hr_zones,
       max(payload) FILTER (WHERE source = 'cycling_ftp' AND entity_key = 'latest') AS cycling_ftp,
       max(payload) FILTER (WHERE source = 'lactate_threshold' AND entity_key = 'latest') AS lactate_threshold,
       max(payload) FILTER (WHERE source = 'race_predictions' AND entity_key = 'latest') AS race_predictions,
       max(payload) FILTER (WHERE source = 'user_profile' AND entity_key = 'latest') AS user_profile
FROM ids i LEFT JOIN a USING (athlete_id)
GROUP BY 1
