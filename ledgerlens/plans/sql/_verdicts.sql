-- Rule probability and verdict for the rows of `scoring` against train statistics.
vstats AS (SELECT * FROM stats WHERE NOT is_global),
gstats AS (SELECT * FROM stats WHERE is_global),
sj AS (
  SELECT s.*, v.count AS vc, v.median AS vm, v.mad AS vmad, g.median AS gm, g.mad AS gmad
  FROM scoring s LEFT JOIN vstats v ON s.vendor = v.vendor LEFT JOIN gstats g ON true),
sz AS (
  SELECT *, total_num IS NULL AS missing,
         total_num IS NOT NULL AND vc IS NOT NULL AND vc >= 5 AS use_vendor,
         0.6745 * (total_num - vm) / vmad AS zv, 0.6745 * (total_num - gm) / gmad AS zg
  FROM sj),
sf AS (
  SELECT *, NOT missing AND NOT use_vendor AND gm IS NOT NULL AS use_global,
         NOT missing AND vc IS NOT NULL AND vc <= 2 AND total_num >= 300 AS rare
  FROM sz),
verdicts AS (
  SELECT *,
    CASE WHEN missing THEN 0.8
         WHEN use_vendor THEN 1.0 / (1.0 + exp(-0.5 * (abs(zv) - 3.5)))
         WHEN gm IS NULL THEN 0.1
         ELSE 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (total_num - gm) / (1.5 * gmad)) - 3.5)))
    END AS rule_prob,
    CAST(missing OR (use_vendor AND abs(zv) >= 3.5) OR (use_global AND abs(zg) >= 5.25) OR rare
         OR ((CASE WHEN missing THEN 2.0 ELSE 0.0 END)
             + (CASE WHEN use_vendor THEN least(abs(zv) / 3.5, 3.0) ELSE 0.0 END)
             + (CASE WHEN use_global THEN least(abs(zg) / 5.25, 2.0) ELSE 0.0 END)
             + (CASE WHEN use_global AND vc IS NULL THEN 0.5 ELSE 0.0 END)
             + (CASE WHEN rare THEN 1.0 ELSE 0.0 END)) >= 2.5 AS INTEGER) AS predicted
  FROM sf)
