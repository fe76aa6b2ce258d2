-- Each signal carries its last non-null value forward within its file.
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
SELECT reading_id, file_name, line_no, ts,
  last_value(rpm IGNORE NULLS) OVER w AS rpm, last_value(speed_kmh IGNORE NULLS) OVER w AS speed_kmh,
  last_value(coolant_c IGNORE NULLS) OVER w AS coolant_c, last_value(tps_pct IGNORE NULLS) OVER w AS tps_pct,
  last_value(fuel_pct IGNORE NULLS) OVER w AS fuel_pct, last_value(fuel_rate IGNORE NULLS) OVER w AS fuel_rate,
  last_value(engine_load IGNORE NULLS) OVER w AS engine_load, last_value(iat_c IGNORE NULLS) OVER w AS iat_c,
  last_value(baro_kpa IGNORE NULLS) OVER w AS baro_kpa
FROM d WINDOW w AS (PARTITION BY file_name ORDER BY line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
