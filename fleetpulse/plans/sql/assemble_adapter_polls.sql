-- One wide nine-signal row per device and poll cycle: each signal is the
-- non-null reading of its command with the smallest attempt.
WITH r AS (
WITH d AS (
  SELECT * FROM adapter_replies QUALIFY row_number() OVER (PARTITION BY device_id, cycle, command, attempt) = 1
), t AS (
  SELECT *, CASE WHEN instr(reply, ':') > 0 THEN substr(reply, instr(reply, ':') + 1) ELSE reply END AS tail FROM d
), u AS (
  SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(replace(replace(replace(tail, 'rpm', ''), 'RPM', ''), 'km/h', ''), 'KM/H', ''), 'kph', ''),
    'KPH', ''), '°C', ''), ' C', ''), '%', ''), 'kPa', ''), 'bar', ''), 'psi', ''), 'V', ''), 'L/h', ''),
    'l/h', ''), 'L', ''), 'l', '') AS stripped FROM t
)
SELECT device_id, cycle, command, attempt, reply, replied_at, trim(command) AS cmd,
  TRY_CAST(nullif(regexp_extract(reply, '[+-]?[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) AS first_value,
  TRY_CAST(regexp_extract_all(replace(stripped, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')[-1] AS DOUBLE) AS last_value
FROM u

), m AS (SELECT *, CASE WHEN cmd = 'AT+RDS093' THEN 'rpm' WHEN cmd = 'AT+RDS125' THEN 'coolant_c' WHEN cmd = 'AT+RDS154' THEN 'speed_kmh' WHEN cmd = 'AT+RDS170' THEN 'fuel_rate' WHEN cmd = 'AT+RDS173' THEN 'tps_pct' WHEN cmd = 'AT+RDS174' THEN 'engine_load' WHEN cmd = 'AT+RDS175' THEN 'iat_c' WHEN cmd = 'AT+RDS178' THEN 'fuel_pct' WHEN cmd = 'AT+RDS187' THEN 'baro_kpa' END AS sig FROM r)
SELECT device_id, cycle, min(replied_at) AS polled_at,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'rpm' AND last_value IS NOT NULL) AS rpm,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'speed_kmh' AND last_value IS NOT NULL) AS speed_kmh,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'coolant_c' AND last_value IS NOT NULL) AS coolant_c,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'tps_pct' AND last_value IS NOT NULL) AS tps_pct,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'fuel_pct' AND last_value IS NOT NULL) AS fuel_pct,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'fuel_rate' AND last_value IS NOT NULL) AS fuel_rate,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'engine_load' AND last_value IS NOT NULL) AS engine_load,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'iat_c' AND last_value IS NOT NULL) AS iat_c,
  first(last_value ORDER BY attempt, replied_at, last_value) FILTER (WHERE sig = 'baro_kpa' AND last_value IS NOT NULL) AS baro_kpa
FROM m WHERE sig IS NOT NULL GROUP BY device_id, cycle
