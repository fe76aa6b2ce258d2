-- Rolling feature rows scored with stored detector 1001 by walking every
-- tree in a recursive CTE.
WITH RECURSIVE d AS (
  SELECT reading_id, file_name, line_no,
    CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
    CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
    CASE WHEN isnan(coolant_c) THEN NULL ELSE coolant_c END AS coolant_c,
    CASE WHEN isnan(tps_pct) THEN NULL ELSE tps_pct END AS tps_pct,
    CASE WHEN isnan(fuel_rate) THEN NULL ELSE fuel_rate END AS fuel_rate,
    CASE WHEN isnan(baro_kpa) THEN NULL ELSE baro_kpa END AS baro_kpa
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
), w AS (
  SELECT reading_id, count(*) OVER w AS n,
    avg(rpm) OVER w AS rpm_mean, stddev_samp(rpm) OVER w AS rpm_std, count(rpm) OVER w AS c1,
    avg(speed_kmh) OVER w AS speed_kmh_mean, stddev_samp(speed_kmh) OVER w AS speed_kmh_std, count(speed_kmh) OVER w AS c2,
    avg(coolant_c) OVER w AS coolant_c_mean, stddev_samp(coolant_c) OVER w AS coolant_c_std, count(coolant_c) OVER w AS c3,
    avg(tps_pct) OVER w AS tps_pct_mean, stddev_samp(tps_pct) OVER w AS tps_pct_std, count(tps_pct) OVER w AS c4,
    avg(fuel_rate) OVER w AS fuel_rate_mean, stddev_samp(fuel_rate) OVER w AS fuel_rate_std, count(fuel_rate) OVER w AS c5,
    avg(baro_kpa) OVER w AS baro_kpa_mean, stddev_samp(baro_kpa) OVER w AS baro_kpa_std, count(baro_kpa) OVER w AS c6
  FROM d
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no, reading_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), feats AS (
  SELECT reading_id, [rpm_mean, rpm_std, speed_kmh_mean, speed_kmh_std, coolant_c_mean, coolant_c_std,
                      tps_pct_mean, tps_pct_std, fuel_rate_mean, fuel_rate_std, baro_kpa_mean, baro_kpa_std] AS x
  FROM w WHERE n = 30 AND c1 = 30 AND c2 = 30 AND c3 = 30 AND c4 = 30 AND c5 = 30 AND c6 = 30
), det AS (
  SELECT * FROM detectors WHERE model_id = 1001
), z AS (
  SELECT f.reading_id,
    list_transform(range(1, len(f.x) + 1), lambda i: (f.x[i] - det.scaler_mean[i]) / det.scaler_scale[i]) AS z
  FROM feats f, det
), nodes AS (
  SELECT DISTINCT tree, node, depth, feature, threshold, left_child, right_child, n_rows
  FROM detector_nodes WHERE model_id = 1001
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
SELECT reading_id, score, CAST(CASE WHEN score < 0 THEN -1 ELSE 1 END AS INTEGER) AS pred,
  CASE WHEN score < 0 THEN 'ANOMALY' ELSE 'NORMAL' END AS status
FROM s
