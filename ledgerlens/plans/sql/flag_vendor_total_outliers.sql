-- Receipts scored against train-split statistics of resolved fields:
-- supplied fields when the record has a fields map, else line extraction.
WITH {normalized}, {extracted},
res AS (
  SELECT id, split,
    CASE WHEN has_fields THEN vendor WHEN len(lines) > 0 THEN x_vendor END AS vendor,
    CASE WHEN has_fields THEN "date" WHEN len(lines) > 0 THEN x_date END AS "date",
    CASE WHEN has_fields THEN total WHEN len(lines) > 0 THEN x_total END AS total
  FROM extracted),
r AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN TRY_CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_num
  FROM res),
kept AS (SELECT vendor, total_num FROM r WHERE split = 'train' AND vendor IS NOT NULL AND total_num IS NOT NULL),
per_vendor AS (SELECT vendor, count(*) AS c, (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS m FROM kept GROUP BY vendor),
vendor_mad AS (SELECT k.vendor, (0.5 * quantile_disc(abs(k.total_num - p.m), 0.5) + 0.5 * -quantile_disc(-(abs(k.total_num - p.m)), 0.5)) AS mad
               FROM kept k JOIN per_vendor p ON k.vendor = p.vendor GROUP BY k.vendor),
overall AS (SELECT count(*) AS c, (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS m FROM kept HAVING count(*) > 0),
overall_mad AS (SELECT (0.5 * quantile_disc(abs(k.total_num - g.m), 0.5) + 0.5 * -quantile_disc(-(abs(k.total_num - g.m)), 0.5)) AS mad FROM kept k, overall g),
vs AS (SELECT p.vendor, p.c AS vc, CAST(p.m AS DOUBLE) AS vm, CAST(greatest(v.mad, 0.05 * abs(p.m), 0.01) AS DOUBLE) AS vmad
       FROM per_vendor p JOIN vendor_mad v ON p.vendor = v.vendor),
gs AS (SELECT CAST(g.m AS DOUBLE) AS gm, CAST(greatest(o.mad, 0.05 * abs(g.m), 0.01) AS DOUBLE) AS gmad
       FROM overall g, overall_mad o),
j AS (SELECT r.*, vs.vc, vs.vm, vs.vmad, gs.gm, gs.gmad
      FROM r LEFT JOIN vs ON r.vendor = vs.vendor LEFT JOIN gs ON true),
z AS (
  SELECT *, total_num IS NULL AS missing,
         total_num IS NOT NULL AND vc IS NOT NULL AND vc >= 5 AS use_vendor,
         0.6745 * (total_num - vm) / vmad AS zv,
         0.6745 * (total_num - gm) / gmad AS zg
  FROM j),
f AS (
  SELECT *, NOT missing AND NOT use_vendor AND gm IS NOT NULL AS use_global,
         NOT missing AND vc IS NOT NULL AND vc <= 2 AND total_num >= 300 AS rare
  FROM z),
s AS (
  SELECT *,
    (CASE WHEN missing THEN 2.0 ELSE 0.0 END)
    + (CASE WHEN use_vendor THEN least(abs(zv) / 3.5, 3.0) ELSE 0.0 END)
    + (CASE WHEN use_global THEN least(abs(zg) / 5.25, 2.0) ELSE 0.0 END)
    + (CASE WHEN use_global AND vc IS NULL THEN 0.5 ELSE 0.0 END)
    + (CASE WHEN rare THEN 1.0 ELSE 0.0 END) AS score
  FROM f)
SELECT id, vendor, "date", total,
  CASE WHEN missing THEN 0.8
       WHEN use_vendor THEN 1.0 / (1.0 + exp(-0.5 * (abs(zv) - 3.5)))
       WHEN gm IS NULL THEN 0.1
       ELSE 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (total_num - gm) / (1.5 * gmad)) - 3.5)))
  END AS rule_prob,
  score,
  CAST(missing OR (use_vendor AND abs(zv) >= 3.5) OR (use_global AND abs(zg) >= 5.25) OR rare OR score >= 2.5
       AS INTEGER) AS is_forged,
  list_filter([
    CASE WHEN missing THEN 'missing_total' END,
    CASE WHEN use_vendor THEN 'vendor_z=' || CAST(CAST(zv AS DECIMAL(18, 2)) AS VARCHAR) END,
    CASE WHEN use_vendor AND abs(zv) >= 3.5 THEN 'vendor_total_outlier' END,
    CASE WHEN use_global THEN 'global_z=' || CAST(CAST(zg AS DECIMAL(18, 2)) AS VARCHAR) END,
    CASE WHEN use_global AND abs(zg) >= 5.25 THEN 'global_total_outlier' END,
    CASE WHEN use_global AND vc IS NULL THEN 'unknown_vendor' END,
    CASE WHEN rare THEN 'rare_vendor_high_total' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM s
