-- Adapter replies parsed in both modes: first number anywhere; last number
-- after the first colon with units removed and decimal commas read.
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
SELECT device_id, cycle, command, attempt, reply, replied_at,
  TRY_CAST(nullif(regexp_extract(reply, '[+-]?[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) AS first_value,
  TRY_CAST(regexp_extract_all(replace(stripped, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')[-1] AS DOUBLE) AS last_value
FROM u
