-- Share of each vehicle's readings the pointwise detector flags, with rule rows.
WITH RECURSIVE d AS (SELECT * REPLACE (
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
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1), feats AS (
  SELECT reading_id, [coalesce(CASE WHEN rpm < 0 THEN 0.0 WHEN rpm > 8000 THEN 8000.0 ELSE rpm END, 0.0), coalesce(CASE WHEN speed_kmh < 0 THEN 0.0 WHEN speed_kmh > 250 THEN 250.0 ELSE speed_kmh END, 0.0), coalesce(CASE WHEN coolant_c < -40 THEN -40.0 WHEN coolant_c > 150 THEN 150.0 ELSE coolant_c END, 0.0), coalesce(CASE WHEN tps_pct < 0 THEN 0.0 WHEN tps_pct > 100 THEN 100.0 ELSE tps_pct END, 0.0), coalesce(CASE WHEN fuel_rate < 0 THEN 0.0 WHEN fuel_rate > 300 THEN 300.0 ELSE fuel_rate END, 0.0), coalesce(CASE WHEN engine_load < 0 THEN 0.0 WHEN engine_load > 100 THEN 100.0 ELSE engine_load END, 0.0), coalesce(CASE WHEN iat_c < -40 THEN -40.0 WHEN iat_c > 150 THEN 150.0 ELSE iat_c END, 0.0), coalesce(CASE WHEN CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END < 50 THEN 50.0 WHEN CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END > 200 THEN 200.0 ELSE CASE WHEN baro_kpa IS NULL OR baro_kpa = 0 THEN 101.3 ELSE baro_kpa END END, 0.0)] AS x FROM d
), det AS (
  SELECT * FROM detectors WHERE model_id = 1002
), z AS (
  SELECT f.reading_id,
    list_transform(range(1, len(f.x) + 1), lambda i: (f.x[i] - det.scaler_mean[i]) / det.scaler_scale[i]) AS z
  FROM feats f, det
), nodes AS (
  SELECT DISTINCT tree, node, depth, feature, threshold, left_child, right_child, n_rows
  FROM detector_nodes WHERE model_id = 1002
), walk AS (
  SELECT z.reading_id, z.z, n.tree, n.node, n.depth, n.feature, n.threshold, n.left_child, n.right_child, n.n_rows
  FROM z, nodes n WHERE n.node = 0
  UNION ALL
  SELECT w.reading_id, w.z, n.tree, n.node, n.depth, n.feature, n.threshold, n.left_child, n.right_child, n.n_rows
  FROM walk w JOIN nodes n ON n.tree = w.tree
   AND n.node = CASE WHEN w.z[w.feature + 1] <= w.threshold THEN w.left_child ELSE w.right_child END
  WHERE w.feature IS NOT NULL
), h AS (
  SELECT reading_id, avg(depth + CASE WHEN n_rows <= 1 THEN 0.0 WHEN n_rows = 2 THEN 1.0
      ELSE 2.0 * (ln(n_rows - 1.0) + 0.5772156649) - 2.0 * (n_rows - 1.0) / n_rows END) AS mean_h
  FROM walk WHERE feature IS NULL GROUP BY reading_id
), s AS (
  SELECT h.reading_id,
    -pow(2.0, -h.mean_h / (2.0 * (ln(det.sample_size - 1.0) + 0.5772156649) - 2.0 * (det.sample_size - 1.0) / det.sample_size))
      - det.score_offset AS score
  FROM h, det
)
, v AS (
  SELECT s.reading_id, s.score, CAST(CASE WHEN s.score < 0 THEN -1 ELSE 1 END AS INTEGER) AS pred,
    CASE WHEN s.score < 0 THEN 'ANOMALY' ELSE 'NORMAL' END AS status,
    concat_ws('; ', CASE WHEN coalesce(d.coolant_c > 110, false) THEN 'OVERHEAT' END,
      CASE WHEN coalesce(d.rpm > 4500 AND d.speed_kmh < 10, false) THEN 'RPM_SPEED_MISMATCH' END,
      CASE WHEN coalesce(d.tps_pct > 95 AND d.rpm < 900, false) THEN 'THROTTLE_IDLE' END) AS notes
  FROM s JOIN d USING (reading_id)
)
SELECT d.vehicle_id, count(*) AS n_rows, count(*) FILTER (WHERE v.pred = -1) AS n_anomalous,
  count(*) FILTER (WHERE v.pred = -1) / count(*) AS anomaly_rate, count(*) FILTER (WHERE v.notes <> '') AS n_rules
FROM v JOIN d USING (reading_id) GROUP BY d.vehicle_id
