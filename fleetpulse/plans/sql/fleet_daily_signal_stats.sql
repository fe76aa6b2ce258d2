-- Per vehicle and day: readings and mean/min/max of rpm, speed and coolant.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), c AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm,
    CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 300 THEN 300.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 140 THEN 140.0 ELSE coolant_c END AS coolant_c
  FROM d WHERE ts IS NOT NULL
)
SELECT vehicle_id, day, count(*) AS n_readings,
  avg(rpm) AS rpm_mean, min(rpm) AS rpm_min, max(rpm) AS rpm_max,
  avg(speed_kmh) AS speed_kmh_mean, min(speed_kmh) AS speed_kmh_min, max(speed_kmh) AS speed_kmh_max,
  avg(coolant_c) AS coolant_c_mean, min(coolant_c) AS coolant_c_min, max(coolant_c) AS coolant_c_max
FROM c GROUP BY ALL
