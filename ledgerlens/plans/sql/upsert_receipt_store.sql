-- Final store: the latest arrival per id.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM receipts)
SELECT id, ocr_lines, fields, vendor, "date", total, is_forged, label, image_path, split, scanned_at, received_at
FROM ranked WHERE rn = 1
