stats AS (
  WITH kept AS (SELECT vendor, total_num FROM norm WHERE split = 'train' AND vendor IS NOT NULL AND total_num IS NOT NULL),
  per_vendor AS (SELECT vendor, count(*) AS c, (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS m FROM kept GROUP BY vendor),
  vendor_mad AS (SELECT k.vendor, (0.5 * quantile_disc(abs(k.total_num - p.m), 0.5) + 0.5 * -quantile_disc(-(abs(k.total_num - p.m)), 0.5)) AS mad
                 FROM kept k JOIN per_vendor p ON k.vendor = p.vendor GROUP BY k.vendor),
  overall AS (SELECT count(*) AS c, (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS m FROM kept HAVING count(*) > 0),
  overall_mad AS (SELECT (0.5 * quantile_disc(abs(k.total_num - g.m), 0.5) + 0.5 * -quantile_disc(-(abs(k.total_num - g.m)), 0.5)) AS mad FROM kept k, overall g)
  SELECT p.vendor, false AS is_global, p.c AS count, CAST(p.m AS DOUBLE) AS median,
         CAST(greatest(v.mad, 0.05 * abs(p.m), 0.01) AS DOUBLE) AS mad
  FROM per_vendor p JOIN vendor_mad v ON p.vendor = v.vendor
  UNION ALL
  SELECT NULL, true, g.c, CAST(g.m AS DOUBLE), CAST(greatest(gm.mad, 0.05 * abs(g.m), 0.01) AS DOUBLE)
  FROM overall g, overall_mad gm
)
