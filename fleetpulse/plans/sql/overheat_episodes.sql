-- Runs of consecutive readings of a file with coolant above 110.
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
  SELECT *, coalesce(coolant_c > 110, false) AS hot,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) AS rn FROM d
), g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY file_name, hot ORDER BY line_no, reading_id) AS grp FROM f
)
SELECT file_name, any_value(vehicle_id) AS vehicle_id, min(line_no) AS start_line, max(line_no) AS end_line,
  count(*) AS n_readings, max(coolant_c) AS peak_coolant, arg_min_null(ts, rn) AS start_ts, arg_max_null(ts, rn) AS end_ts
FROM g WHERE hot GROUP BY file_name, grp
