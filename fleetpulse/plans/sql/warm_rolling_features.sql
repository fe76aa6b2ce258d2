-- Live-style features over each signal's last 30 non-null values in its file.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), n AS (
  SELECT *, count(rpm) OVER run AS n_rpm, count(speed_kmh) OVER run AS n_speed_kmh, count(coolant_c) OVER run AS n_coolant_c, count(tps_pct) OVER run AS n_tps_pct, count(fuel_rate) OVER run AS n_fuel_rate, count(baro_kpa) OVER run AS n_baro_kpa FROM d
  WINDOW run AS (PARTITION BY file_name ORDER BY line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT reading_id,
  coalesce(avg(rpm) OVER (PARTITION BY file_name ORDER BY n_rpm RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS rpm_mean, coalesce(stddev_samp(rpm) OVER (PARTITION BY file_name ORDER BY n_rpm RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS rpm_std,
  coalesce(avg(speed_kmh) OVER (PARTITION BY file_name ORDER BY n_speed_kmh RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS speed_kmh_mean, coalesce(stddev_samp(speed_kmh) OVER (PARTITION BY file_name ORDER BY n_speed_kmh RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS speed_kmh_std,
  coalesce(avg(coolant_c) OVER (PARTITION BY file_name ORDER BY n_coolant_c RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS coolant_c_mean, coalesce(stddev_samp(coolant_c) OVER (PARTITION BY file_name ORDER BY n_coolant_c RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS coolant_c_std,
  coalesce(avg(tps_pct) OVER (PARTITION BY file_name ORDER BY n_tps_pct RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS tps_pct_mean, coalesce(stddev_samp(tps_pct) OVER (PARTITION BY file_name ORDER BY n_tps_pct RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS tps_pct_std,
  coalesce(avg(fuel_rate) OVER (PARTITION BY file_name ORDER BY n_fuel_rate RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS fuel_rate_mean, coalesce(stddev_samp(fuel_rate) OVER (PARTITION BY file_name ORDER BY n_fuel_rate RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS fuel_rate_std,
  coalesce(avg(baro_kpa) OVER (PARTITION BY file_name ORDER BY n_baro_kpa RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS baro_kpa_mean, coalesce(stddev_samp(baro_kpa) OVER (PARTITION BY file_name ORDER BY n_baro_kpa RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS baro_kpa_std
FROM n
