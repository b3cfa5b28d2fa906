WITH {normalized},
m AS (SELECT (0.5 * quantile_disc(total_num, 0.5) + 0.5 * -quantile_disc(-(total_num), 0.5)) AS med FROM norm WHERE total_num IS NOT NULL),
d AS (SELECT (0.5 * quantile_disc(abs(total_num - m.med), 0.5) + 0.5 * -quantile_disc(-(abs(total_num - m.med)), 0.5)) AS mad FROM norm, m WHERE total_num IS NOT NULL)
SELECT id, total_num,
       CASE WHEN total_num IS NULL THEN NULL WHEN d.mad = 0 THEN 0.0
            ELSE 0.6745 * (total_num - m.med) / d.mad END AS robust_z
FROM norm, m, d
