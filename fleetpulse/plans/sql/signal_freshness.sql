-- Per reading and signal: last good value, its age, and whether it is fresh.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), t AS (SELECT * FROM d WHERE ts IS NOT NULL), f AS (
SELECT reading_id, vehicle_id, 'rpm' AS signal, last_value(rpm IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN rpm IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'speed_kmh' AS signal, last_value(speed_kmh IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN speed_kmh IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'coolant_c' AS signal, last_value(coolant_c IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN coolant_c IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'tps_pct' AS signal, last_value(tps_pct IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN tps_pct IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'fuel_pct' AS signal, last_value(fuel_pct IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN fuel_pct IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'fuel_rate' AS signal, last_value(fuel_rate IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN fuel_rate IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'engine_load' AS signal, last_value(engine_load IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN engine_load IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'iat_c' AS signal, last_value(iat_c IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN iat_c IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, 'baro_kpa' AS signal, last_value(baro_kpa IGNORE NULLS) OVER w AS last_value, (epoch_us(ts) - epoch_us(last_value(CASE WHEN baro_kpa IS NOT NULL THEN ts END IGNORE NULLS) OVER w)) / 1e6 AS age_sec FROM t WINDOW w AS (PARTITION BY file_name ORDER BY ts, line_no, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT reading_id, signal, last_value, age_sec, coalesce(age_sec <= 2.0, false) AS fresh FROM f
