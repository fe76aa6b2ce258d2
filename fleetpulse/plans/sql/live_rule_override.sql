-- Live status override by the last base rule that fires, with absent values
-- read as zero or skipped.
WITH d AS (
  SELECT reading_id,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed,
    CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant,
    CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)
SELECT reading_id,
  CASE WHEN coalesce(tps, 0) > 95 AND coalesce(rpm, 0) < 900 THEN 'ANOMALY: THROTTLE_IDLE'
       WHEN coalesce(rpm, 0) > 4500 AND coalesce(speed, 0) < 10 THEN 'ANOMALY: RPM_SPEED_MISMATCH'
       WHEN coalesce(coolant, 0) > 110 THEN 'ANOMALY: OVERHEAT' END AS override_zero,
  CASE WHEN tps > 95 AND rpm < 900 THEN 'ANOMALY: THROTTLE_IDLE'
       WHEN rpm > 4500 AND speed < 10 THEN 'ANOMALY: RPM_SPEED_MISMATCH'
       WHEN coolant > 110 THEN 'ANOMALY: OVERHEAT' END AS override_skip
FROM d
