-- Readings with at least one signal, their signal count and completeness.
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
  SELECT reading_id, file_name, CAST((rpm IS NOT NULL)::INT + (speed_kmh IS NOT NULL)::INT + (coolant_c IS NOT NULL)::INT + (tps_pct IS NOT NULL)::INT + (fuel_pct IS NOT NULL)::INT + (fuel_rate IS NOT NULL)::INT + (engine_load IS NOT NULL)::INT + (iat_c IS NOT NULL)::INT + (baro_kpa IS NOT NULL)::INT AS INTEGER) AS n_signals FROM d
)
SELECT reading_id, file_name, n_signals, n_signals = 9 AS complete FROM n WHERE n_signals > 0
