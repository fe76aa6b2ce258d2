-- Readings projected onto detector 1001's signals; absent signals as 0.0;
-- files with fewer than two present signals left out.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), p AS (SELECT *, count(rpm) OVER (PARTITION BY file_name) > 0 AS p_rpm, count(speed_kmh) OVER (PARTITION BY file_name) > 0 AS p_speed_kmh, count(coolant_c) OVER (PARTITION BY file_name) > 0 AS p_coolant_c, count(tps_pct) OVER (PARTITION BY file_name) > 0 AS p_tps_pct, count(fuel_rate) OVER (PARTITION BY file_name) > 0 AS p_fuel_rate, count(baro_kpa) OVER (PARTITION BY file_name) > 0 AS p_baro_kpa FROM d), q AS (SELECT *, CAST(p_rpm::INT + p_speed_kmh::INT + p_coolant_c::INT + p_tps_pct::INT + p_fuel_rate::INT + p_baro_kpa::INT AS INTEGER) AS n_present FROM p)
SELECT reading_id, file_name, CASE WHEN p_rpm THEN rpm ELSE 0.0 END AS rpm, CASE WHEN p_speed_kmh THEN speed_kmh ELSE 0.0 END AS speed_kmh, CASE WHEN p_coolant_c THEN coolant_c ELSE 0.0 END AS coolant_c, CASE WHEN p_tps_pct THEN tps_pct ELSE 0.0 END AS tps_pct, CASE WHEN p_fuel_rate THEN fuel_rate ELSE 0.0 END AS fuel_rate, CASE WHEN p_baro_kpa THEN baro_kpa ELSE 0.0 END AS baro_kpa, n_present
FROM q WHERE n_present >= 2
