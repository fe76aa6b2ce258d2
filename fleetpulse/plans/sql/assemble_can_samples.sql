-- At each manifold-pressure frame, the latest known value of all six signals.
WITH x AS (
WITH d AS (
  SELECT * FROM can_frames QUALIFY row_number() OVER (PARTITION BY device_id, seq) = 1
), b AS (
  SELECT *, CASE WHEN octet_length(payload) > 0 THEN (instr('0123456789ABCDEF', substr(hex(payload), 1, 1)) - 1) * 16 + (instr('0123456789ABCDEF', substr(hex(payload), 2, 1)) - 1) END AS b0, CASE WHEN octet_length(payload) > 1 THEN (instr('0123456789ABCDEF', substr(hex(payload), 3, 1)) - 1) * 16 + (instr('0123456789ABCDEF', substr(hex(payload), 4, 1)) - 1) END AS b1, CASE WHEN octet_length(payload) > 2 THEN (instr('0123456789ABCDEF', substr(hex(payload), 5, 1)) - 1) * 16 + (instr('0123456789ABCDEF', substr(hex(payload), 6, 1)) - 1) END AS b2, CASE WHEN octet_length(payload) > 3 THEN (instr('0123456789ABCDEF', substr(hex(payload), 7, 1)) - 1) * 16 + (instr('0123456789ABCDEF', substr(hex(payload), 8, 1)) - 1) END AS a, CASE WHEN octet_length(payload) > 4 THEN (instr('0123456789ABCDEF', substr(hex(payload), 9, 1)) - 1) * 16 + (instr('0123456789ABCDEF', substr(hex(payload), 10, 1)) - 1) END AS bb FROM d
), r AS (
  SELECT *, CASE WHEN can_id < 2024 OR can_id > 2031 THEN 'other_id'
                 WHEN payload IS NULL OR octet_length(payload) < 3 OR b0 < 3 THEN 'short'
                 WHEN b1 = 127 THEN 'negative_response' WHEN b1 <> 65 THEN 'not_mode_01'
                 WHEN b2 NOT IN (12, 13, 5, 17, 16, 11) THEN 'unsupported_pid' END AS reason
  FROM b
)
SELECT device_id, seq, can_id, captured_at, CAST(b2 AS INTEGER) AS pid,
  CASE b2 WHEN 12 THEN 'rpm' WHEN 13 THEN 'speed' WHEN 5 THEN 'coolant_temp' WHEN 17 THEN 'tps' WHEN 16 THEN 'maf'
          WHEN 11 THEN 'map' END AS signal,
  CAST(CASE b2 WHEN 12 THEN CASE WHEN b0 >= 4 THEN floor((a * 256 + bb) / 4) END WHEN 13 THEN a WHEN 5 THEN a - 40
          WHEN 17 THEN floor(a * 100 / 255.0 + 0.5) WHEN 16 THEN CASE WHEN b0 >= 4 THEN a * 256 + bb END
          WHEN 11 THEN a END AS DOUBLE) AS value
FROM r WHERE reason IS NULL

), f AS (
  SELECT device_id, seq, captured_at, pid,
  last_value(CASE WHEN signal = 'rpm' THEN value END IGNORE NULLS) OVER w AS rpm,
  last_value(CASE WHEN signal = 'speed' THEN value END IGNORE NULLS) OVER w AS speed,
  last_value(CASE WHEN signal = 'coolant_temp' THEN value END IGNORE NULLS) OVER w AS coolant_temp,
  last_value(CASE WHEN signal = 'tps' THEN value END IGNORE NULLS) OVER w AS tps,
  last_value(CASE WHEN signal = 'maf' THEN value END IGNORE NULLS) OVER w AS maf,
  last_value(CASE WHEN signal = 'map' THEN value END IGNORE NULLS) OVER w AS map
  FROM x WINDOW w AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT device_id, seq, captured_at, rpm, speed, coolant_temp, tps, maf, map FROM f WHERE pid = 11
