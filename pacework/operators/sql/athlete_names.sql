-- Stored display name, else the owner name of the lowest-keyed archived summary, else none.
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
owners AS (
  SELECT athlete_id, arg_min(json_extract_string(payload, '$.ownerFullName'), entity_key) AS owner
  FROM a
  WHERE source = 'activity_summary' AND json_type(payload, '$.ownerFullName') = 'VARCHAR'
  GROUP BY 1)
SELECT i.athlete_id,
       CASE WHEN t.display_name IS NOT NULL AND t.display_name <> '' THEN t.display_name ELSE o.owner END AS name,
       CASE WHEN t.display_name IS NOT NULL AND t.display_name <> '' THEN 'stored'
            WHEN o.owner IS NOT NULL THEN 'archive' ELSE 'none' END AS source
FROM ids i LEFT JOIN athletes t USING (athlete_id) LEFT JOIN owners o USING (athlete_id)
