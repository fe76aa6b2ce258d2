-- Every reading clamped under each of the five range profiles.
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
SELECT reading_id, 'ingest' AS profile, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm, CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 300 THEN 300.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 140 THEN 140.0 ELSE coolant_c END AS coolant_c, CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END AS tps_pct, CASE WHEN fuel_pct < 0 THEN 0.0 WHEN fuel_pct > 100 THEN 100.0 ELSE fuel_pct END AS fuel_pct, CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 200 THEN 200.0 ELSE fuel_rate END AS fuel_rate, CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END AS engine_load, CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 120 THEN 120.0 ELSE iat_c END AS iat_c, CASE WHEN baro_kpa < 0 THEN 0.0 WHEN baro_kpa > 200 THEN 200.0 ELSE baro_kpa END AS baro_kpa FROM d
UNION ALL
SELECT reading_id, 'train' AS profile, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm, CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 150 THEN 150.0 ELSE coolant_c END AS coolant_c, CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END AS tps_pct, fuel_pct AS fuel_pct, CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 300 THEN 300.0 ELSE fuel_rate END AS fuel_rate, CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END AS engine_load, CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 150 THEN 150.0 ELSE iat_c END AS iat_c, CASE WHEN baro_kpa < 50 THEN 50.0 WHEN baro_kpa > 200 THEN 200.0 ELSE baro_kpa END AS baro_kpa FROM d
UNION ALL
SELECT reading_id, 'serve' AS profile, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm, CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 150 THEN 150.0 ELSE coolant_c END AS coolant_c, CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END AS tps_pct, CASE WHEN fuel_pct < 0 THEN 0.0 WHEN fuel_pct > 100 THEN 100.0 ELSE fuel_pct END AS fuel_pct, CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 300 THEN 300.0 ELSE fuel_rate END AS fuel_rate, CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END AS engine_load, CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 150 THEN 150.0 ELSE iat_c END AS iat_c, CASE WHEN baro_kpa < 50 THEN 50.0 WHEN baro_kpa > 200 THEN 200.0 ELSE baro_kpa END AS baro_kpa FROM d
UNION ALL
SELECT reading_id, 'serve_legacy' AS profile, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm, CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 130 THEN 130.0 ELSE coolant_c END AS coolant_c, CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END AS tps_pct, CASE WHEN fuel_pct < 0 THEN 0.0 WHEN fuel_pct > 100 THEN 100.0 ELSE fuel_pct END AS fuel_pct, fuel_rate AS fuel_rate, engine_load AS engine_load, iat_c AS iat_c, baro_kpa AS baro_kpa FROM d
UNION ALL
SELECT reading_id, 'live' AS profile, CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END AS rpm, CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END AS speed_kmh, CASE WHEN coolant_c < 0 THEN 0.0 WHEN coolant_c > 130 THEN 130.0 ELSE coolant_c END AS coolant_c, CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END AS tps_pct, CASE WHEN fuel_pct < 0 THEN 0.0 WHEN fuel_pct > 100 THEN 100.0 ELSE fuel_pct END AS fuel_pct, CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 300 THEN 300.0 ELSE fuel_rate END AS fuel_rate, CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END AS engine_load, CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 150 THEN 150.0 ELSE iat_c END AS iat_c, CASE WHEN baro_kpa < 50 THEN 50.0 WHEN baro_kpa > 200 THEN 200.0 ELSE baro_kpa END AS baro_kpa FROM d
