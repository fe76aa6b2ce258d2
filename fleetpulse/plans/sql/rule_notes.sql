-- Base engine rules that fire on each distinct reading, in rule order.
WITH d AS (
  SELECT reading_id,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed,
    CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant,
    CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
), f AS (
  SELECT reading_id,
    coalesce(coolant > 110, false) AS r1,
    coalesce(rpm > 4500 AND speed < 10, false) AS r2,
    coalesce(tps > 95 AND rpm < 900, false) AS r3
  FROM d
)
SELECT reading_id,
  concat_ws('; ', CASE WHEN r1 THEN 'OVERHEAT' END, CASE WHEN r2 THEN 'RPM_SPEED_MISMATCH' END,
            CASE WHEN r3 THEN 'THROTTLE_IDLE' END) AS notes,
  CAST(r1::INT + r2::INT + r3::INT AS INTEGER) AS n_rules
FROM f
