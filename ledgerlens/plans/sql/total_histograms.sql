-- Equal-width bins over each group's own range; bin i is [lower, upper), the last holds the maximum.
WITH {normalized},
vals AS (
  SELECT 'total' AS histogram, 'all' AS "group", total_num AS x, 30 AS n FROM norm WHERE total_num IS NOT NULL
  UNION ALL SELECT 'total_by_class', CAST(is_forged AS VARCHAR), total_num, 20 FROM norm WHERE total_num IS NOT NULL
  UNION ALL SELECT 'length_by_class', CAST(is_forged AS VARCHAR), CAST(length(text) AS DOUBLE), 30 FROM norm),
ranges AS (SELECT histogram, "group", n, min(x) AS lo, max(x) AS hi FROM vals GROUP BY histogram, "group", n),
placed AS (
  SELECT v.histogram, v."group", v.x, r.n, r.lo, r.hi,
         least(greatest(CAST(floor((v.x - r.lo) * r.n / (r.hi - r.lo)) AS INTEGER) + 1, 1), r.n) AS guess
  FROM vals v JOIN ranges r ON v.histogram = r.histogram AND v."group" = r."group" AND r.hi > r.lo),
fixed AS (
  SELECT histogram, "group",
    CASE WHEN guess > 1 AND x < lo + (hi - lo) * (guess - 1) / n THEN guess - 1
         WHEN guess < n AND x >= lo + (hi - lo) * guess / n THEN guess + 1
         ELSE guess END AS bin
  FROM placed
  UNION ALL
  SELECT v.histogram, v."group", 1 FROM vals v JOIN ranges r
    ON v.histogram = r.histogram AND v."group" = r."group" AND r.hi = r.lo),
counts AS (SELECT histogram, "group", bin, count(*) AS c FROM fixed GROUP BY histogram, "group", bin),
bins AS (SELECT histogram, "group", n, lo, hi, unnest(range(1, n + 1)) AS bin FROM ranges)
SELECT b.histogram, b."group", CAST(b.bin AS INTEGER) AS bin,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (b.hi - b.lo) * (b.bin - 1) / b.n END AS lower,
  CASE WHEN b.hi = b.lo OR b.bin = b.n THEN b.hi ELSE b.lo + (b.hi - b.lo) * b.bin / b.n END AS upper,
  CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM bins b LEFT JOIN counts c ON b.histogram = c.histogram AND b."group" = c."group" AND b.bin = c.bin
