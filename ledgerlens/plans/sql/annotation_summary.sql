WITH {regions},
img AS (SELECT path FROM image_files WHERE width > 0 AND height > 0),
exported AS (
  SELECT m.image, m.split, CASE WHEN trim(m.forged) IN ('1', 'True') THEN 1 ELSE 0 END AS forged
  FROM split_manifest m JOIN img i ON i.path = 'findit/' || m.split || '/' || m.image),
nb AS (SELECT image, count(*) AS n FROM regions GROUP BY image),
s AS (SELECT e.split, e.forged, coalesce(nb.n, 0) AS boxes FROM exported e LEFT JOIN nb ON nb.image = e.image)
SELECT split, CAST(count(*) AS BIGINT) AS n_images, CAST(sum(forged) AS BIGINT) AS forged_sum, avg(forged) AS forged_mean,
       CAST(sum(boxes) AS BIGINT) AS boxes_sum, avg(boxes) AS boxes_mean
FROM s GROUP BY split
