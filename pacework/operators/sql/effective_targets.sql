-- Nine targets per athlete: defaults overlaid with saved JSON numbers; easy-zone limit truncated and clamped.
WITH ids AS (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM target_settings),
s AS (
  SELECT athlete_id, CASE WHEN json_valid(settings) AND json_type(settings) = 'OBJECT' THEN settings END AS j
  FROM target_settings),
v AS (
  SELECT athlete_id,
    CASE WHEN json_type(j, '$.cadence_band_low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.cadence_band_low') AS DOUBLE) END AS cadence_band_low,
    CASE WHEN json_type(j, '$.cadence_band_high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.cadence_band_high') AS DOUBLE) END AS cadence_band_high,
    CASE WHEN json_type(j, '$.ftp_fallback_w') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.ftp_fallback_w') AS DOUBLE) END AS ftp_fallback_w,
    CASE WHEN json_type(j, '$.easy_zone_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN trunc(CAST(json_extract(j, '$.easy_zone_max') AS DOUBLE)) END AS easy_zone_max,
    CASE WHEN json_type(j, '$.easy_target_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.easy_target_pct') AS DOUBLE) END AS easy_target_pct,
    CASE WHEN json_type(j, '$.z2_cap_bpm_note') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.z2_cap_bpm_note') AS DOUBLE) END AS z2_cap_bpm_note,
    CASE WHEN json_type(j, '$.acwr_low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.acwr_low') AS DOUBLE) END AS acwr_low,
    CASE WHEN json_type(j, '$.acwr_high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.acwr_high') AS DOUBLE) END AS acwr_high,
    CASE WHEN json_type(j, '$.pool_length_m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.pool_length_m') AS DOUBLE) END AS pool_length_m
  FROM s)
SELECT i.athlete_id,
       coalesce(cadence_band_low, 165) AS cadence_band_low, coalesce(cadence_band_high, 175) AS cadence_band_high,
       coalesce(ftp_fallback_w, 200) AS ftp_fallback_w,
       CAST(greatest(1, least(5, coalesce(easy_zone_max, 2))) AS INTEGER) AS easy_zone_max,
       coalesce(easy_target_pct, 80) AS easy_target_pct, coalesce(z2_cap_bpm_note, 145) AS z2_cap_bpm_note,
       coalesce(acwr_low, 0.8) AS acwr_low, coalesce(acwr_high, 1.3) AS acwr_high,
       coalesce(pool_length_m, 25) AS pool_length_m
FROM ids i LEFT JOIN v USING (athlete_id)
