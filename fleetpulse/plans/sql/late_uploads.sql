-- Trip files uploaded more than three days after their last reading.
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
  SELECT file_id, arg_min(file_name, uploaded_at) AS file_name, arg_min(vehicle_id, uploaded_at) AS vehicle_id,
    min(uploaded_at) AS uploaded_at FROM log_files GROUP BY file_id
), l AS (SELECT file_name, max(ts) AS last_ts FROM d GROUP BY file_name)
SELECT file_id, f.file_name, vehicle_id, last_ts, uploaded_at,
  (epoch_us(uploaded_at) - epoch_us(last_ts)) / 3.6e9 AS delay_hours
FROM f JOIN l USING (file_name)
WHERE last_ts IS NOT NULL AND (epoch_us(uploaded_at) - epoch_us(last_ts)) / 3.6e9 > 72
