WITH {normalized}, {stats}, {latest},
scoring AS (SELECT * FROM lnorm),
{verdicts},
labels AS (
  SELECT id, arg_max(coalesce(is_forged, label.is_forged), received_at) AS label
  FROM receipts WHERE coalesce(is_forged, label.is_forged) IS NOT NULL GROUP BY id)
SELECT v.id, v.predicted, CAST(l.label AS INTEGER) AS label FROM verdicts v JOIN labels l ON v.id = l.id
