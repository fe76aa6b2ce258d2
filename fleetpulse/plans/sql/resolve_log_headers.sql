-- Every header column mapped to the panel scheme by exact alias.
WITH f AS (
  SELECT * FROM log_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1
), h AS (
  SELECT file_id, file_name, CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END AS hd FROM f
), s AS (
  SELECT file_id, file_name,
    string_split(hd, CASE WHEN instr(hd, ';') > 0 AND instr(hd, ',') = 0 THEN ';' ELSE ',' END) AS parts FROM h
), x AS (
  SELECT file_id, file_name, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS raw_name FROM s
)
SELECT file_id, position, raw_name, CASE WHEN lower(trim(raw_name)) IN ('timestamp', 'time', 'date', 'datetime', 'logtime') THEN 'timestamp' WHEN lower(trim(raw_name)) IN ('rpm', 'enginerpm', 'engine speed', 'engine_rpm', 'engine_speed', 'obd.rpm') THEN 'rpm' WHEN lower(trim(raw_name)) IN ('speed', 'vehiclespeed', 'vehicle_speed', 'spd', 'obd.speed', 'speed_kmh', 'kmh', 'km/h') THEN 'speed_kmh' WHEN lower(trim(raw_name)) IN ('coolant', 'coolant temperature', 'engine coolant temperature', 'obd.coolant', 'coolant_c', 'temp', 'temp_c', 'ect') THEN 'coolant_c' WHEN lower(trim(raw_name)) IN ('tps', 'throttle position', 'throttle', 'obd.tps', 'tps_pct', 'throttle_pct') THEN 'tps_pct' WHEN lower(trim(raw_name)) IN ('fuel', 'fuel level', 'fuellevel', 'obd.fuel', 'fuel_pct', 'fuel_level') THEN 'fuel_pct' WHEN lower(trim(raw_name)) IN ('fuel_rate', 'fuel rate', 'fuelrate', 'maf_lh', 'lph', 'l/h', 'consumption') THEN 'fuel_rate' WHEN lower(trim(raw_name)) IN ('engine_load', 'load', 'calculated engine load', 'load_pct', 'obd.load') THEN 'engine_load' WHEN lower(trim(raw_name)) IN ('iat', 'intake air temperature', 'obd.iat', 'iat_c', 'intake_temp') THEN 'iat_c' WHEN lower(trim(raw_name)) IN ('baro', 'barometric pressure', 'map', 'map_kpa', 'baro_kpa', 'intake manifold pressure') THEN 'baro_kpa' WHEN lower(trim(raw_name)) IN ('label', 'status', 'falha', 'class', 'target') THEN 'label' END AS target FROM x
