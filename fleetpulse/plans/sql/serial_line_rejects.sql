-- Serial lines that do not decode, with the first reason that applies.
WITH d AS (
  SELECT * FROM serial_lines QUALIFY row_number() OVER (PARTITION BY device_id, seq) = 1
), p AS (
  SELECT device_id, seq, received_at, line, trim(line, E' \t\r\n') AS t,
    string_split(trim(line, E' \t\r\n'), ',') AS f FROM d
), v AS (
  SELECT *, len(f) AS n,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                     THEN TRY_CAST(trim(x) AS DOUBLE) END) AS num
  FROM p
), ok AS (
  SELECT *, coalesce(n >= 4 AND num[1] IS NOT NULL AND num[2] IS NOT NULL AND num[3] IS NOT NULL AND num[4] IS NOT NULL
    AND (n < 5 OR trim(f[5]) = '' OR num[5] IS NOT NULL) AND (n < 6 OR trim(f[6]) = '' OR num[6] IS NOT NULL), false) AS good
  FROM v
)
SELECT device_id, seq, received_at, line,
  CASE WHEN line IS NULL OR t = '' THEN 'empty' WHEN starts_with(t, '#') THEN 'comment'
       WHEN n < 4 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM ok WHERE NOT good
