WITH {normalized}
SELECT vendor, CAST(count(*) AS BIGINT) AS count, avg(total_num) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(total_num) END AS std,
       min(total_num) AS min, max(total_num) AS max, CAST((0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS DOUBLE) AS median
FROM norm WHERE vendor IS NOT NULL AND total_num IS NOT NULL GROUP BY vendor
