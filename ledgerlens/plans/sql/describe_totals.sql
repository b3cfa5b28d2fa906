WITH {normalized},
vals AS (
  SELECT 'all' AS "group", total_num AS x FROM norm WHERE total_num IS NOT NULL
  UNION ALL SELECT CAST(is_forged AS VARCHAR), total_num FROM norm WHERE total_num IS NOT NULL),
groups AS (SELECT * FROM (VALUES ('all'), ('0'), ('1')) t("group")),
agg AS (
  SELECT "group", count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS mx
  FROM vals GROUP BY "group")
SELECT g."group", CAST(coalesce(a.n, 0) AS BIGINT) AS count, a.mean,
       CASE WHEN a.n >= 2 THEN a.std END AS std, a.mn AS min,
       CAST(a.q25 AS DOUBLE) AS q25, CAST(a.q50 AS DOUBLE) AS q50, CAST(a.q75 AS DOUBLE) AS q75, a.mx AS max
FROM groups g LEFT JOIN agg a ON g."group" = a."group"
