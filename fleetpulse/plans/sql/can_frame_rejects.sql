-- CAN frames that do not decode, with the first reason that applies.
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
SELECT device_id, seq, can_id, payload, captured_at, reason FROM r WHERE reason IS NOT NULL
