WITH {normalized},
counts AS (SELECT total_num AS x, count(*) AS c FROM norm WHERE total_num IS NOT NULL GROUP BY total_num),
m AS (SELECT (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS med
      FROM norm WHERE total_num IS NOT NULL),
d AS (SELECT (0.5 * quantile_disc(abs(total_num - m.med), 0.5) + 0.5 * -quantile_disc(-(abs(total_num - m.med)), 0.5)) AS mad
      FROM norm, m WHERE total_num IS NOT NULL),
z AS (SELECT id, total_num, CASE WHEN d.mad = 0 THEN 0.0 ELSE 0.6745 * (total_num - m.med) / d.mad END AS robust_z
      FROM norm, m, d WHERE total_num IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY robust_z DESC, id, total_num) AS INTEGER) AS rank, id, total_num, robust_z
FROM z ORDER BY robust_z DESC, id, total_num LIMIT 10
