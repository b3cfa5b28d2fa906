WITH {normalized}, {stats}, {latest},
scoring AS (SELECT * FROM lnorm WHERE split = 'test' AND NOT starts_with(id, 'cord_') AND label_value IS NOT NULL),
{verdicts},
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label_value = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label_value = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label_value = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label_value = 1 AND predicted = 0) AS fn
  FROM verdicts),
k AS (
  SELECT n, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1
  FROM k)
SELECT 'genuine' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'forged', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, CAST(n AS BIGINT) FROM f
