-- Athlete x daily source x day presence of non-empty fetches for the seven days before 2024-12-30.
WITH ids AS (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM payloads),
src AS (SELECT unnest(['user_summary', 'hrv', 'sleep', 'stress', 'training_status', 'training_readiness',
                       'max_metrics', 'body_battery_events']) AS source),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2024-12-23', TIMESTAMP '2024-12-29', INTERVAL 1 DAY) t(d)),
seen AS (
  SELECT DISTINCT athlete_id, source, ref_date AS date FROM payloads
  WHERE error IS NULL AND payload IS NOT NULL AND json_valid(payload)
    AND NOT (json_type(payload) = 'NULL'
             OR (json_type(payload) = 'OBJECT' AND json_keys(payload) = [])
             OR (json_type(payload) = 'ARRAY' AND json_array_length(payload) = 0)))
SELECT i.athlete_id, s.source, d.date, (x.athlete_id IS NOT NULL) AS present
FROM ids i CROSS JOIN src s CROSS JOIN days d
LEFT JOIN seen x ON x.athlete_id = i.athlete_id AND x.source = s.source AND x.date = d.date
