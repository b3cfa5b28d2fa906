-- Share of nulls per receipts column and per fields map key, ranked.
WITH rates AS (
  SELECT 'id' AS "column", avg(CASE WHEN id IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM receipts
  UNION ALL SELECT 'ocr_lines', avg(CASE WHEN ocr_lines IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'fields', avg(CASE WHEN fields IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'vendor', avg(CASE WHEN vendor IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'date', avg(CASE WHEN "date" IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'total', avg(CASE WHEN total IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'is_forged', avg(CASE WHEN is_forged IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'label', avg(CASE WHEN label IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'image_path', avg(CASE WHEN image_path IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'split', avg(CASE WHEN split IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'scanned_at', avg(CASE WHEN scanned_at IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'received_at', avg(CASE WHEN received_at IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'fields_vendor', avg(CASE WHEN fields['vendor'] IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'fields_date', avg(CASE WHEN fields['date'] IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
  UNION ALL SELECT 'fields_total', avg(CASE WHEN fields['total'] IS NULL THEN 1.0 ELSE 0.0 END) FROM receipts
)
SELECT "column", CAST(missing_rate AS DOUBLE) AS missing_rate,
       CAST(row_number() OVER (ORDER BY missing_rate DESC, "column") AS INTEGER) AS rank
FROM rates
