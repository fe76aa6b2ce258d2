-- Vendor-format files and the vendor columns each lacks.
WITH f AS (
  SELECT * FROM log_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1
), h AS (
  SELECT file_id, file_name, CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END AS hd FROM f
), s AS (
  SELECT file_id, file_name,
    string_split(hd, CASE WHEN instr(hd, ';') > 0 AND instr(hd, ',') = 0 THEN ';' ELSE ',' END) AS parts FROM h
), x AS (
  SELECT file_id, file_name, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS raw_name FROM s
), g AS (
  SELECT file_id, any_value(file_name) AS file_name, list(trim(raw_name)) AS fl FROM x GROUP BY file_id
)
SELECT file_id, file_name, list_sort(list_filter(['Engine RPM [RPM]', 'Vehicle Speed Sensor [km/h]', 'Engine Coolant Temperature [Â°C]', 'Absolute Throttle Position [%]', 'Air Flow Rate from Mass Flow Sensor [g/s]', 'Accelerator Pedal Position D [%]', 'Intake Air Temperature [Â°C]', 'Intake Manifold Absolute Pressure [kPa]'], lambda c: NOT list_contains(fl, c))) AS missing,
  CAST(8 - len(list_filter(['Engine RPM [RPM]', 'Vehicle Speed Sensor [km/h]', 'Engine Coolant Temperature [Â°C]', 'Absolute Throttle Position [%]', 'Air Flow Rate from Mass Flow Sensor [g/s]', 'Accelerator Pedal Position D [%]', 'Intake Air Temperature [Â°C]', 'Intake Manifold Absolute Pressure [kPa]'], lambda c: NOT list_contains(fl, c))) AS INTEGER) AS n_present
FROM g WHERE list_contains(fl, 'Engine RPM [RPM]')
