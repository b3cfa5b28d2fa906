-- Latest arrival per id, with the number of distinct arrival times.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn,
         count(DISTINCT received_at) OVER (PARTITION BY id) AS nv
  FROM receipts)
SELECT id, ocr_lines, fields, vendor, "date", total, is_forged, label, image_path, split, scanned_at, received_at,
       CAST(nv AS INTEGER) AS n_versions
FROM ranked WHERE rn = 1
