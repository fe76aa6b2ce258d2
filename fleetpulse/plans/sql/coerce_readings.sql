-- Typed readings: parsed times (UTC), NaN-free signals, clean labels.
WITH d AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
), t AS (
  SELECT *, trim(logged_at) AS lt FROM d
)
SELECT reading_id, file_name, line_no,
  CASE WHEN regexp_full_match(lt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?') THEN TRY_CAST(lt AS TIMESTAMP)
       WHEN regexp_full_match(lt, '[0-9]+') THEN make_timestamp(TRY_CAST(lt AS BIGINT) * 1000000) END AS ts,
  CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
  CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
  CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant_c,
  CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps_pct,
  CASE WHEN isnan(fuel_pct) THEN NULL ELSE fuel_pct END AS fuel_pct,
  CASE WHEN isnan(fuel_rate) THEN NULL ELSE fuel_rate END AS fuel_rate,
  CASE WHEN isnan(engine_load) THEN NULL ELSE engine_load END AS engine_load,
  CASE WHEN isnan(iat_c) THEN NULL ELSE iat_c END AS iat_c,
  CASE WHEN isnan(baro_kpa) THEN NULL ELSE baro_kpa END AS baro_kpa,
  nullif(lower(trim(label, E' \t\r\n')), '') AS label
FROM t
