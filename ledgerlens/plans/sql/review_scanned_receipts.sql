-- Fields from each image's detection lines, sanity reasons (forged at two) and suspicious boxes.
WITH {detections}, {extracted}, {review},
t AS (
  SELECT *, total IS NOT NULL AND total <> '' AS has_total,
         regexp_replace(replace(total, ',', '.'), '^\s+|\s+$', '', 'g') AS tt
  FROM reviewed),
n AS (
  SELECT *, has_total AND regexp_full_match(tt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND TRY_CAST(tt AS DOUBLE) IS NOT NULL AS ok, TRY_CAST(tt AS DOUBLE) AS tv
  FROM t),
a AS (
  SELECT *, CASE WHEN ok THEN list_filter(
              list_transform(regexp_extract_all(text, '\b[0-9]+[.,][0-9]{2}\b'), lambda m: CAST(replace(m, ',', '.') AS DOUBLE)),
              lambda v: v > CAST(1.05 AS DOUBLE) * tv) ELSE []::DOUBLE[] END AS larger
  FROM n),
r AS (
  SELECT image_id, vendor, "date", total, list_filter([
      CASE WHEN vendor IS NULL OR vendor = '' THEN 'missing_vendor' END,
      CASE WHEN "date" IS NULL OR "date" = '' THEN 'missing_date' END,
      CASE WHEN NOT has_total THEN 'missing_total' END,
      CASE WHEN has_total AND NOT ok THEN 'total_not_number' END,
      CASE WHEN ok AND tv > 5000 THEN 'high_total' END,
      CASE WHEN ok AND tv <= 0 THEN 'non_positive_total' END,
      CASE WHEN len(larger) > 0 THEN 'amount_above_total' END,
      CASE WHEN contains(lower(coalesce(vendor, '')), 'unknown') OR contains(lower(coalesce(vendor, '')), 'test')
                OR contains(lower(coalesce(vendor, '')), 'xxx') THEN 'synthetic_vendor' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM a),
s AS (SELECT image_id, list(box_no ORDER BY box_no) FILTER (WHERE hit) AS boxes FROM matched GROUP BY image_id)
SELECT r.image_id, r.vendor, r."date", r.total, CAST(len(r.reasons) >= 2 AS INTEGER) AS is_forged,
       r.reasons AS anomaly_reasons, coalesce(s.boxes, []::INTEGER[]) AS suspicious_boxes
FROM r LEFT JOIN s ON s.image_id = r.image_id
