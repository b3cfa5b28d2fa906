WITH ids AS (SELECT DISTINCT id FROM receipts),
found AS (
  SELECT i.id, min_by(f.path, c.pref) AS path
  FROM ids i CROSS JOIN (VALUES (0, '.png'), (1, '.jpg'), (2, '.jpeg'), (3, '.tif'), (4, '.tiff')) c(pref, ext)
  JOIN image_files f ON f.path = 'images/' || i.id || c.ext
  GROUP BY i.id)
SELECT i.id, coalesce(f.path, 'images/' || i.id || '.png') AS image_path, f.path IS NOT NULL AS "exists"
FROM ids i LEFT JOIN found f ON f.id = i.id
