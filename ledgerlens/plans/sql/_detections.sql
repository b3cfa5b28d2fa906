-- Normalised detections (det_kept) and each image's lines in box order (norm).
det_kept AS (
  WITH kept AS (
  SELECT *,
    CASE WHEN points IS NOT NULL THEN text ELSE regexp_replace(text, '^\s+|\s+$', '', 'g') END AS t,
    list_transform(points, lambda p: p[1]) AS xs, list_transform(points, lambda p: p[2]) AS ys
  FROM ocr_detections
  WHERE points IS NOT NULL OR regexp_replace(text, '^\s+|\s+$', '', 'g') <> '')
  SELECT image_id,
    CAST(row_number() OVER (PARTITION BY image_id ORDER BY det_no) AS INTEGER) AS box_no,
    t AS text,
    CASE WHEN points IS NOT NULL THEN CAST(trunc(list_min(xs)) AS INTEGER) ELSE "left" END AS x,
    CASE WHEN points IS NOT NULL THEN CAST(trunc(list_min(ys)) AS INTEGER) ELSE top END AS y,
    CASE WHEN points IS NOT NULL THEN CAST(trunc(list_max(xs) - list_min(xs)) AS INTEGER) ELSE width END AS w,
    CASE WHEN points IS NOT NULL THEN CAST(trunc(list_max(ys) - list_min(ys)) AS INTEGER) ELSE height END AS h
  FROM kept
),
norm AS (
  SELECT image_id AS id, list(text ORDER BY box_no) AS lines FROM det_kept GROUP BY image_id
)
