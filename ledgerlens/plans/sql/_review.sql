reviewed AS (
  SELECT id AS image_id, lines, x_vendor AS vendor, x_date AS "date", x_total AS total,
         array_to_string(lines, chr(10)) AS text,
         list_transform(list_concat(
           CASE WHEN x_vendor IS NULL OR x_vendor = '' THEN lines[1:5] ELSE []::VARCHAR[] END,
           CASE WHEN x_total IS NOT NULL AND x_total <> '' THEN [x_total] ELSE []::VARCHAR[] END), lambda t: t) AS terms
  FROM extracted),
matched AS (
  SELECT d.image_id, d.box_no,
         list_filter(r.terms, lambda t: contains(lower(d.text), lower(t)))[1] AS matched_term,
         len(list_filter(r.terms, lambda t: contains(lower(d.text), lower(t)))) > 0 AS hit
  FROM det_kept d JOIN reviewed r ON r.image_id = d.image_id)
