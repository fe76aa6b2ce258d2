-- Runs of at least ten consecutive missing readings of a signal its file carries.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), l AS (
SELECT file_name, 'rpm' AS signal, line_no, reading_id, rpm IS NULL AS is_null, count(rpm) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (rpm IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'speed_kmh' AS signal, line_no, reading_id, speed_kmh IS NULL AS is_null, count(speed_kmh) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (speed_kmh IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'coolant_c' AS signal, line_no, reading_id, coolant_c IS NULL AS is_null, count(coolant_c) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (coolant_c IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'tps_pct' AS signal, line_no, reading_id, tps_pct IS NULL AS is_null, count(tps_pct) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (tps_pct IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'fuel_pct' AS signal, line_no, reading_id, fuel_pct IS NULL AS is_null, count(fuel_pct) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (fuel_pct IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'fuel_rate' AS signal, line_no, reading_id, fuel_rate IS NULL AS is_null, count(fuel_rate) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (fuel_rate IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'engine_load' AS signal, line_no, reading_id, engine_load IS NULL AS is_null, count(engine_load) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (engine_load IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'iat_c' AS signal, line_no, reading_id, iat_c IS NULL AS is_null, count(iat_c) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (iat_c IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
UNION ALL
SELECT file_name, 'baro_kpa' AS signal, line_no, reading_id, baro_kpa IS NULL AS is_null, count(baro_kpa) OVER (PARTITION BY file_name) AS has, row_number() OVER (PARTITION BY file_name ORDER BY line_no, reading_id) - row_number() OVER (PARTITION BY file_name, (baro_kpa IS NULL) ORDER BY line_no, reading_id) AS grp FROM d
)
SELECT file_name, signal, min(line_no) AS start_line, max(line_no) AS end_line, count(*) AS n_readings
FROM l WHERE is_null AND has > 0 GROUP BY file_name, signal, grp HAVING count(*) >= 10
