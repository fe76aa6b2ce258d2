-- Uploaded logs grouped by identical header (byte-order mark removed).
WITH h AS (
  SELECT *, CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END AS hd FROM log_files
)
SELECT hd AS header, CASE WHEN instr(hd, ';') > 0 AND instr(hd, ',') = 0 THEN ';' ELSE ',' END AS delimiter,
  count(DISTINCT file_id) AS n_files, list_sort(list(DISTINCT file_name)) AS files, min(uploaded_at) AS first_uploaded
FROM h GROUP BY hd
