WITH {normalized},
train AS (SELECT is_forged FROM norm WHERE split = 'train'),
n AS (SELECT count(*) AS n FROM train),
classes AS (SELECT * FROM (VALUES (0), (1)) t(is_forged)),
per AS (SELECT c.is_forged, (SELECT count(*) FROM train t WHERE t.is_forged = c.is_forged) AS rows FROM classes c)
SELECT CAST(per.is_forged AS INTEGER) AS is_forged, CAST(rows AS BIGINT) AS rows,
       n.n / (2.0 * greatest(rows, 1)) AS weight
FROM per, n
