-- Per vehicle and day, readings that broke each base rule.
WITH d AS (SELECT * REPLACE (
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
    CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant_c,
    CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps_pct,
    CASE WHEN isnan(fuel_pct) THEN NULL ELSE fuel_pct END AS fuel_pct,
    CASE WHEN isnan(fuel_rate) THEN NULL ELSE fuel_rate END AS fuel_rate,
    CASE WHEN isnan(engine_load) THEN NULL ELSE engine_load END AS engine_load,
    CASE WHEN isnan(iat_c) THEN NULL ELSE iat_c END AS iat_c,
    CASE WHEN isnan(baro_kpa) THEN NULL ELSE baro_kpa END AS baro_kpa,
    nullif(lower(trim(label, E' \t\r\n')), '') AS label),
    CASE WHEN regexp_full_match(trim(logged_at), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?') THEN TRY_CAST(trim(logged_at) AS TIMESTAMP)
         WHEN regexp_full_match(trim(logged_at), '[0-9]+') THEN make_timestamp(TRY_CAST(trim(logged_at) AS BIGINT) * 1000000) END AS ts
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), f AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day,
    coalesce(coolant_c > 110, false) AS r1, coalesce(rpm > 4500 AND speed_kmh < 10, false) AS r2,
    coalesce(tps_pct > 95 AND rpm < 900, false) AS r3
  FROM d WHERE ts IS NOT NULL
), g AS (
  SELECT vehicle_id, day, count(*) AS n_readings, count(*) FILTER (WHERE r1) AS c1,
    count(*) FILTER (WHERE r2) AS c2, count(*) FILTER (WHERE r3) AS c3 FROM f GROUP BY ALL
)
SELECT vehicle_id, day, 'OVERHEAT' AS code, c1 AS n_fired, n_readings FROM g WHERE c1 > 0
UNION ALL SELECT vehicle_id, day, 'RPM_SPEED_MISMATCH', c2, n_readings FROM g WHERE c2 > 0
UNION ALL SELECT vehicle_id, day, 'THROTTLE_IDLE', c3, n_readings FROM g WHERE c3 > 0
