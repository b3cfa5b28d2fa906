WITH {normalized}
SELECT id, text, vendor, "date", total, is_forged, false AS is_auxiliary
FROM norm WHERE split = 'train' AND NOT starts_with(id, 'cord_')
UNION ALL
SELECT id, text, vendor, "date", total, is_forged, true
FROM (
  SELECT n.* FROM norm n
  WHERE starts_with(id, 'cord_') AND split IN ('train', 'validation')
  ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END, id, received_at
  LIMIT 3000)
