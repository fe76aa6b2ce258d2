-- Serial lines decoded into six-signal samples; lines that do not decode are dropped.
WITH d AS (
  SELECT * FROM serial_lines QUALIFY row_number() OVER (PARTITION BY device_id, seq) = 1
), p AS (
  SELECT device_id, seq, received_at, line, string_split(trim(line, E' \t\r\n'), ',') AS f FROM d
), v AS (
  SELECT *, len(f) AS n,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                     THEN TRY_CAST(trim(x) AS DOUBLE) END) AS num
  FROM p
)
SELECT device_id, seq, received_at, num[1] AS rpm, num[2] AS speed, num[3] AS coolant_temp, num[4] AS tps,
  CASE WHEN n >= 5 THEN num[5] END AS maf, CASE WHEN n >= 6 THEN num[6] END AS map
FROM v
WHERE n >= 4 AND num[1] IS NOT NULL AND num[2] IS NOT NULL AND num[3] IS NOT NULL AND num[4] IS NOT NULL
  AND (n < 5 OR trim(f[5]) = '' OR num[5] IS NOT NULL)
  AND (n < 6 OR trim(f[6]) = '' OR num[6] IS NOT NULL)
