-- Mean of each signal per 100 ms bucket of a file, with the bucket's label.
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), b AS (
  SELECT *, CAST(floor(epoch_ms(ts) / 100) AS BIGINT) AS bucket FROM d WHERE ts IS NOT NULL
), lab AS (
  SELECT file_name, bucket, label FROM (
    SELECT file_name, bucket, label, count(*) AS c FROM b WHERE label IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY file_name, bucket ORDER BY c DESC, label) = 1
), g AS (
  SELECT file_name, bucket, avg(rpm) AS rpm, avg(speed_kmh) AS speed_kmh, avg(coolant_c) AS coolant_c, avg(tps_pct) AS tps_pct, avg(fuel_pct) AS fuel_pct, avg(fuel_rate) AS fuel_rate, avg(engine_load) AS engine_load, avg(iat_c) AS iat_c, avg(baro_kpa) AS baro_kpa, count(*) AS n_rows FROM b GROUP BY ALL
)
SELECT g.file_name, g.bucket, g.bucket - min(g.bucket) OVER (PARTITION BY g.file_name) AS pos,
  make_timestamp(g.bucket * 100 * 1000) AS slot_ts, g.rpm, g.speed_kmh, g.coolant_c, g.tps_pct, g.fuel_pct, g.fuel_rate, g.engine_load, g.iat_c, g.baro_kpa, lab.label, g.n_rows
FROM g LEFT JOIN lab USING (file_name, bucket)
