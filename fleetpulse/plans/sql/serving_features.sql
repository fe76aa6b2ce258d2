-- Dashboard detector input per reading: sea-level pressure for missing or
-- zero, serve clamps, remaining nulls as zero.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
SELECT reading_id, coalesce(CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END, 0.0) AS rpm, coalesce(CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END, 0.0) AS speed_kmh, coalesce(CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 150 THEN 150.0 ELSE coolant_c END, 0.0) AS coolant_c, coalesce(CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END, 0.0) AS tps_pct, coalesce(CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 300 THEN 300.0 ELSE fuel_rate END, 0.0) AS fuel_rate, coalesce(CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END, 0.0) AS engine_load, coalesce(CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 150 THEN 150.0 ELSE iat_c END, 0.0) AS iat_c, coalesce(CASE WHEN CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END < 50 THEN 50.0 WHEN CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END > 200 THEN 200.0 ELSE CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END END, 0.0) AS baro_kpa FROM d
