-- One row per trip file: time extent, size, peaks, rule rows, upload time.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), g AS (
  SELECT file_name, any_value(vehicle_id) AS vehicle_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
    max(rpm) AS max_rpm, max(speed_kmh) AS max_speed, max(coolant_c) AS max_coolant,
    count(*) FILTER (WHERE coalesce(coolant_c > 110, false) OR coalesce(rpm > 4500 AND speed_kmh < 10, false)
                        OR coalesce(tps_pct > 95 AND rpm < 900, false)) AS n_rule_rows
  FROM d GROUP BY file_name
), u AS (SELECT file_name, min(uploaded_at) AS uploaded_at FROM log_files GROUP BY file_name)
SELECT g.file_name, vehicle_id, n_readings, first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_sec,
  max_rpm, max_speed, max_coolant, n_rule_rows, u.uploaded_at
FROM g LEFT JOIN u USING (file_name)
