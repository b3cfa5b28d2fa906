-- Exported images (present and readable) with their normalised region label lines.
WITH {regions},
img AS (SELECT path, width, height FROM image_files WHERE width > 0 AND height > 0),
exported AS (
  SELECT m.*, i.width AS iw, i.height AS ih FROM split_manifest m
  JOIN img i ON i.path = 'findit/' || m.split || '/' || m.image),
labels AS (
  SELECT e.image, list(printf('0 %.6f %.6f %.6f %.6f', (r.x + r.w / 2.0) / e.iw, (r.y + r.h / 2.0) / e.ih,
                              r.w / e.iw, r.h / e.ih) ORDER BY r.region_no) AS label_lines, count(*) AS nb
  FROM exported e JOIN regions r ON r.image = e.image GROUP BY e.image)
SELECT e.image, 'images/' || e.split || '/' || e.image AS image_path, e.split,
  CASE WHEN trim(e.forged) IN ('1', 'True') THEN 1 ELSE 0 END AS forged,
  CAST(coalesce(l.nb, 0) AS INTEGER) AS num_boxes,
  TRY_CAST(trim(e.digital_annotation) AS INTEGER) AS digital_annotation,
  TRY_CAST(trim(e.handwritten_annotation) AS INTEGER) AS handwritten_annotation,
  coalesce(l.label_lines, []::VARCHAR[]) AS label_lines
FROM exported e LEFT JOIN labels l ON l.image = e.image
