WITH {normalized}, {stats}, {latest},
scoring AS (SELECT * FROM lnorm WHERE split = 'test' AND NOT starts_with(id, 'cord_') AND label_value IS NOT NULL),
{verdicts},
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label_value = 1) AS n_forged,
         count(*) FILTER (WHERE label_value = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label_value = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label_value = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label_value = 1 AND predicted = 0) AS fn
  FROM verdicts),
r AS (SELECT *, tp / greatest(tp + fp, 1) AS p, tp / greatest(tp + fn, 1) AS rc FROM c)
SELECT CAST(n AS BIGINT) AS n, CAST(n_forged AS BIGINT) AS n_forged, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       round_even((tp + tn) / greatest(n, 1), 4) AS accuracy, round_even(p, 4) AS precision,
       round_even(rc, 4) AS recall, round_even(2 * p * rc / greatest(p + rc, 1e-9), 4) AS f1
FROM r
