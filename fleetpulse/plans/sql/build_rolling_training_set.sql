-- Rolling detector training rows: 30-row mean and sample std of six signals,
-- full null-free windows only.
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
