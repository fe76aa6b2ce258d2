-- Mean and population std per rolling feature over the training rows.
WITH t AS (
WITH d AS (
  SELECT reading_id, file_name, line_no,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
    CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant_c,
    CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps_pct,
    CASE WHEN isnan(fuel_rate) THEN NULL ELSE fuel_rate END AS fuel_rate,
    CASE WHEN isnan(baro_kpa) THEN NULL ELSE baro_kpa END AS baro_kpa
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
), w AS (
  SELECT reading_id, file_name, line_no, count(*) OVER w AS n,
    avg(rpm) OVER w AS rpm_mean, stddev_samp(rpm) OVER w AS rpm_std, count(rpm) OVER w AS c1,
    avg(speed_kmh) OVER w AS speed_kmh_mean, stddev_samp(speed_kmh) OVER w AS speed_kmh_std, count(speed_kmh) OVER w AS c2,
    avg(coolant_c) OVER w AS coolant_c_mean, stddev_samp(coolant_c) OVER w AS coolant_c_std, count(coolant_c) OVER w AS c3,
    avg(tps_pct) OVER w AS tps_pct_mean, stddev_samp(tps_pct) OVER w AS tps_pct_std, count(tps_pct) OVER w AS c4,
    avg(fuel_rate) OVER w AS fuel_rate_mean, stddev_samp(fuel_rate) OVER w AS fuel_rate_std, count(fuel_rate) OVER w AS c5,
    avg(baro_kpa) OVER w AS baro_kpa_mean, stddev_samp(baro_kpa) OVER w AS baro_kpa_std, count(baro_kpa) OVER w AS c6
  FROM d
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no, reading_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT reading_id, file_name, line_no, rpm_mean, rpm_std, speed_kmh_mean, speed_kmh_std,
  coolant_c_mean, coolant_c_std, tps_pct_mean, tps_pct_std, fuel_rate_mean, fuel_rate_std,
  baro_kpa_mean, baro_kpa_std
FROM w WHERE n = 30 AND c1 = 30 AND c2 = 30 AND c3 = 30 AND c4 = 30 AND c5 = 30 AND c6 = 30

)
SELECT 'rpm_mean' AS feature, CAST(0 AS INTEGER) AS position, avg(rpm_mean) AS mean, CASE WHEN stddev_pop(rpm_mean) = 0 THEN 1.0 ELSE stddev_pop(rpm_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'rpm_std' AS feature, CAST(1 AS INTEGER) AS position, avg(rpm_std) AS mean, CASE WHEN stddev_pop(rpm_std) = 0 THEN 1.0 ELSE stddev_pop(rpm_std) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'speed_kmh_mean' AS feature, CAST(2 AS INTEGER) AS position, avg(speed_kmh_mean) AS mean, CASE WHEN stddev_pop(speed_kmh_mean) = 0 THEN 1.0 ELSE stddev_pop(speed_kmh_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'speed_kmh_std' AS feature, CAST(3 AS INTEGER) AS position, avg(speed_kmh_std) AS mean, CASE WHEN stddev_pop(speed_kmh_std) = 0 THEN 1.0 ELSE stddev_pop(speed_kmh_std) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'coolant_c_mean' AS feature, CAST(4 AS INTEGER) AS position, avg(coolant_c_mean) AS mean, CASE WHEN stddev_pop(coolant_c_mean) = 0 THEN 1.0 ELSE stddev_pop(coolant_c_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'coolant_c_std' AS feature, CAST(5 AS INTEGER) AS position, avg(coolant_c_std) AS mean, CASE WHEN stddev_pop(coolant_c_std) = 0 THEN 1.0 ELSE stddev_pop(coolant_c_std) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'tps_pct_mean' AS feature, CAST(6 AS INTEGER) AS position, avg(tps_pct_mean) AS mean, CASE WHEN stddev_pop(tps_pct_mean) = 0 THEN 1.0 ELSE stddev_pop(tps_pct_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'tps_pct_std' AS feature, CAST(7 AS INTEGER) AS position, avg(tps_pct_std) AS mean, CASE WHEN stddev_pop(tps_pct_std) = 0 THEN 1.0 ELSE stddev_pop(tps_pct_std) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'fuel_rate_mean' AS feature, CAST(8 AS INTEGER) AS position, avg(fuel_rate_mean) AS mean, CASE WHEN stddev_pop(fuel_rate_mean) = 0 THEN 1.0 ELSE stddev_pop(fuel_rate_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'fuel_rate_std' AS feature, CAST(9 AS INTEGER) AS position, avg(fuel_rate_std) AS mean, CASE WHEN stddev_pop(fuel_rate_std) = 0 THEN 1.0 ELSE stddev_pop(fuel_rate_std) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'baro_kpa_mean' AS feature, CAST(10 AS INTEGER) AS position, avg(baro_kpa_mean) AS mean, CASE WHEN stddev_pop(baro_kpa_mean) = 0 THEN 1.0 ELSE stddev_pop(baro_kpa_mean) END AS scale, count(*) AS n_rows FROM t
UNION ALL
SELECT 'baro_kpa_std' AS feature, CAST(11 AS INTEGER) AS position, avg(baro_kpa_std) AS mean, CASE WHEN stddev_pop(baro_kpa_std) = 0 THEN 1.0 ELSE stddev_pop(baro_kpa_std) END AS scale, count(*) AS n_rows FROM t
